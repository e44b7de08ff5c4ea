-- uses: typed_fills
WITH days AS (
    SELECT coin, day, sum(notional) AS volume, avg(price)::DOUBLE AS mean_price
    FROM typed_fills
    GROUP BY ALL
)
SELECT today.coin, today.day, today.volume::DOUBLE AS volume,
    avg(earlier.volume)::DOUBLE AS baseline, today.mean_price,
    today.mean_price
        / nullif(max(earlier.mean_price) FILTER (today.day - earlier.day = 86400000), 0) - 1
        AS price_change
FROM days AS today
JOIN days AS earlier
    ON earlier.coin = today.coin AND (today.day - earlier.day) // 86400000 BETWEEN 1 AND 7
GROUP BY today.coin, today.day, today.volume, today.mean_price
HAVING today.volume * count(*) > 2 * sum(earlier.volume) AND round(abs(price_change), 12) < 0.01
