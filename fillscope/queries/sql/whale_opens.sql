-- uses: smart_opens
SELECT user_address, coin, oid, direction, count(*) AS fills, sum(notional)::DOUBLE AS notional,
    min(time) AS first_time, max(time) AS last_time
FROM smart_opens
GROUP BY ALL
HAVING sum(notional) > 1000000
