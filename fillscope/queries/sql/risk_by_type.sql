-- uses: profiles
WITH measured AS (
    SELECT 'sharpe' AS metric, trader_type, sharpe_ratio AS x FROM profiles WHERE trading_days >= 5
    UNION ALL
    SELECT 'position_size', trader_type, total_volume / total_fills FROM profiles
)
SELECT metric, trader_type, count(*) AS traders,
    round(avg(x)::DECIMAL(38, 8), 2)::DOUBLE AS avg_value,
    round(median(x)::DECIMAL(38, 8), 2)::DOUBLE AS median_value,
    round(max(x)::DECIMAL(38, 8), 2)::DOUBLE AS max_value
FROM measured
GROUP BY ALL
