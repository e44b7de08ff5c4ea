-- uses: smart_fills
SELECT coin, day, hour,
    sum(opened_long) AS longs, sum(opened_short) AS shorts, count(DISTINCT user_address) AS traders
FROM smart_fills
GROUP BY ALL
