-- uses: typed_fills, profiles_by_day
WITH days AS (
    SELECT coin, day, count(DISTINCT (hour, user_address)) AS trader_hours,
        coalesce(sum(notional) FILTER (dir LIKE 'Open Long%'), 0)::DOUBLE AS long_volume,
        coalesce(sum(notional) FILTER (dir LIKE 'Open Short%'), 0)::DOUBLE AS short_volume
    FROM typed_fills
    SEMI JOIN (FROM profiles_by_day WHERE trader_type = 'SMART_DIRECTIONAL') USING (user_address, day)
    GROUP BY ALL
), scored AS (
    SELECT coin, day,
        round((long_volume / nullif(short_volume, 0))::DECIMAL(38, 9), 2)::DOUBLE AS ls_ratio,
        (trader_hours - avg(trader_hours) OVER (PARTITION BY day))
            / coalesce(nullif(stddev_samp(trader_hours) OVER (PARTITION BY day), 0), 1) AS z
    FROM days
), instants AS (
    SELECT coin, day, hours, day + (24 + hours) * 3600000::BIGINT AS instant
    FROM (SELECT coin, day, unnest([0, 1, 24, 168]) AS hours FROM days)
), prices AS (
    SELECT i.coin, i.day, hours,
        CASE WHEN instant <= (SELECT max(time) FROM fills) THEN price END AS price
    FROM instants AS i JOIN typed_fills AS f ON f.coin = i.coin AND f.time < instant
    QUALIFY row_number() OVER (
        PARTITION BY i.coin, i.day, hours ORDER BY time DESC, tid DESC NULLS LAST, f.price DESC
    ) = 1
)
SELECT coin, day, later.hours AS horizon_hours, ls_ratio,
    round(z::DECIMAL(38, 9), 2)::DOUBLE AS trader_zscore,
    (trader_zscore > 1.5 AND ls_ratio > 2) IS TRUE AS is_alert,
    entry.price::DOUBLE AS entry_price,
    later.price::DOUBLE AS exit_price,
    exit_price / nullif(entry_price, 0) - 1 AS forward_return
FROM scored
JOIN prices AS entry USING (coin, day)
JOIN prices AS later USING (coin, day)
WHERE entry.hours = 0 AND later.hours > 0
