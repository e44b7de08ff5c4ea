-- Profiles as reports show them, with the unrounded profile in column "exact".
-- uses: profiles
SELECT user_address, trader_type, trading_days, profiles AS exact,
    total_fills AS trades,
    round(total_volume, 2)::DOUBLE AS volume,
    round(net_pnl, 2)::DOUBLE AS net_pnl,
    round(fees_paid, 2)::DOUBLE AS fees,
    round((100 * maker_pct)::DECIMAL(38, 9), 1)::DOUBLE AS maker_pct,
    round((100 * win_rate)::DECIMAL(38, 9), 1)::DOUBLE AS win_rate,
    round((10000 * mtm_tv)::DECIMAL(38, 9), 2)::DOUBLE AS edge_bps,
    round(sharpe_ratio, 2) AS sharpe
FROM profiles
