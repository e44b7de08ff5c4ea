-- uses: coin_days
SELECT today.coin, today.day, today.liquidation_count,
    today.liquidation_volume::DOUBLE AS liquidation_volume,
    avg(earlier.liquidation_volume)::DOUBLE AS baseline,
    today.liquidation_volume / nullif(baseline, 0) AS spike_ratio
FROM coin_days AS today
JOIN coin_days AS earlier
    ON earlier.coin = today.coin AND (today.day - earlier.day) // 86400000 BETWEEN 1 AND 7
GROUP BY today.coin, today.day, today.liquidation_count, today.liquidation_volume
HAVING today.liquidation_volume * count(*) > 2 * sum(earlier.liquidation_volume)
