-- uses: typed_fills
SELECT coalesce(strftime(epoch_ms(day), '%Y-%m-%d'), 'all') AS period,
    count(*) AS fills, count(*) // 2 AS trades,
    sum(notional)::DOUBLE AS raw_volume, sum(notional) / 2 AS one_sided_volume,
    count(DISTINCT user_address) AS unique_traders, count(DISTINCT coin) AS unique_coins,
    min(time) AS first_time, max(time) AS last_time
FROM typed_fills
GROUP BY ROLLUP (day)
