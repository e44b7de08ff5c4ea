-- uses: typed_fills
SELECT tid, count(*) AS fills,
    count(*) FILTER (side = 'B') AS buys, count(*) FILTER (side = 'A') AS sells,
    min(time) AS first_time,
    CASE count(*) WHEN 1 THEN 'single' WHEN 2 THEN 'mismatch' ELSE 'excess' END AS problem
FROM typed_fills
WHERE tid IS NOT NULL
GROUP BY tid
HAVING [count(*), buys, sells, count(DISTINCT (time, coin, price, size))] != [2, 1, 1, 1]
