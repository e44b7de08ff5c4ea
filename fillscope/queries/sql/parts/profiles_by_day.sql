-- Each trader's profile as it stood at the end of each of their active days.
-- uses: trader_days
WITH so_far AS (
    SELECT user_address, day,
        min(day) OVER past AS first_day,
        count(*) OVER past AS trading_days,
        count(*) FILTER (realized_pnl > 0) OVER past AS profitable_days,
        max(unique_coins) OVER past AS unique_coins,
        (sum(fill_count) OVER past)::BIGINT AS total_fills,
        (sum(liquidation_fills) OVER past)::BIGINT AS liquidation_fills,
        (sum(twap_fills) OVER past)::BIGINT AS twap_fills,
        sum(maker_fills) OVER past / sum(fill_count) OVER past AS maker_pct,
        sum(winning_fills) OVER past / nullif(sum(closing_fills) OVER past, 0) AS win_rate,
        sum(volume) OVER past AS total_volume,
        sum(liquidation_volume) OVER past AS liquidation_volume,
        sum(twap_volume) OVER past AS twap_volume,
        sum(realized_pnl) OVER past AS realized_pnl,
        sum(fees_paid) OVER past AS fees_paid,
        sum(realized_pnl - fees_paid - builder_fees_paid) OVER past AS net_pnl,
        list(realized_pnl) OVER past AS daily_pnl
    FROM trader_days
    WINDOW past AS (PARTITION BY user_address ORDER BY day)
)
SELECT * EXCLUDE (daily_pnl),
    liquidation_fills / total_fills AS liquidation_pct,
    realized_pnl / nullif(total_volume, 0) AS mtm_tv,
    if(list_unique(daily_pnl) = 1, 0, list_avg(daily_pnl) / list_stddev_samp(daily_pnl) * sqrt(365))
        AS sharpe_ratio,
    CASE
        WHEN 5 * liquidation_fills >= total_fills THEN 'LIQUIDATOR'
        WHEN total_volume = 0 THEN 'RETAIL'
        WHEN maker_pct >= 0.7 AND 1000 * abs(realized_pnl) <= total_volume THEN 'HFT'
        WHEN net_pnl >= 100000 AND 1000 * realized_pnl >= total_volume AND sharpe_ratio >= 1
            THEN 'SMART_DIRECTIONAL'
        ELSE 'RETAIL'
    END AS trader_type
FROM so_far
