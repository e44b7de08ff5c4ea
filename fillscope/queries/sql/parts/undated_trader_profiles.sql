-- The trader profiles without the time at which they were built.
-- uses: profiles, trader_days
SELECT user_address, first_day AS first_trade_time, last_day AS last_trade_time,
    trading_days, total_fills, total_volume::DOUBLE AS total_volume, unique_coins,
    realized_pnl::DOUBLE AS realized_pnl, fees_paid::DOUBLE AS fees_paid, builder_fees_paid,
    net_pnl::DOUBLE AS net_pnl, maker_pct, win_rate, mtm_tv, long_ratio,
    liquidation_fills, liquidation_volume::DOUBLE AS liquidation_volume, liquidation_pct,
    twap_fills, twap_volume::DOUBLE AS twap_volume,
    twap_volume / nullif(total_volume, 0) AS twap_pct,
    sharpe_ratio, trader_type
FROM profiles
JOIN (
    SELECT user_address, sum(builder_fees_paid)::DOUBLE AS builder_fees_paid,
        sum(open_long_count) / nullif(sum(open_long_count + open_short_count), 0) AS long_ratio
    FROM trader_days
    GROUP BY user_address
) USING (user_address)
