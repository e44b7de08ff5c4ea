-- uses: smart_hours
WITH days AS (
    SELECT coin, day, sum(traders)::BIGINT AS trader_hours,
        sum(longs)::DOUBLE AS long_volume, sum(shorts)::DOUBLE AS short_volume
    FROM smart_hours
    GROUP BY ALL
), scored AS (
    SELECT *,
        (trader_hours - avg(trader_hours) OVER (PARTITION BY day))
            / coalesce(nullif(stddev_samp(trader_hours) OVER (PARTITION BY day), 0), 1) AS z
    FROM days
)
SELECT * EXCLUDE (z),
    round((long_volume / nullif(short_volume, 0))::DECIMAL(38, 9), 2)::DOUBLE AS ls_ratio,
    round(z::DECIMAL(38, 9), 2)::DOUBLE AS trader_zscore,
    (trader_zscore > 1.5 AND ls_ratio > 2) IS TRUE AS is_alert
FROM scored
