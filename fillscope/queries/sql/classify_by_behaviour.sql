-- uses: trader_lifetime, closed_trade_metrics, population_sharpe
WITH habits AS (
    SELECT user_address, maker_pct, turnover, realized_pnl,
        realized_pnl / nullif(trader_lifetime.total_volume, 0) AS mtm_tv, avg_hold_hours, sharpe,
        maker_pct >= 0.7 AND turnover >= 5 AND mtm_tv <= 0.001 AND avg_hold_hours <= 1 AS fast,
        mtm_tv >= 0.001 AND avg_hold_hours >= 1 AS directional
    FROM trader_lifetime
    JOIN population_sharpe USING (user_address)
    LEFT JOIN closed_trade_metrics USING (user_address)
)
SELECT * EXCLUDE (fast, directional),
    CASE
        WHEN fast THEN 'HFT'
        WHEN directional AND realized_pnl >= 100000 AND sharpe >= 1 THEN 'SMART_DIRECTIONAL'
        WHEN avg_hold_hours >= 24 AND maker_pct >= 0.5 THEN 'BASIS'
        ELSE 'RETAIL'
    END AS behaviour_type,
    CASE
        WHEN fast THEN 'HFT'
        WHEN directional AND realized_pnl >= 500000 AND sharpe >= 1.5 THEN 'SMART_DIRECTIONAL'
        WHEN avg_hold_hours >= 24 AND turnover <= 0.5 THEN 'LIKELY_BASIS'
        ELSE 'RETAIL'
    END AS strict_type
FROM habits
