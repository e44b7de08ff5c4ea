-- uses: smart_opens
SELECT user_address, coin, oid, direction, min(time) AS alert_time,
    min(so_far)::DOUBLE AS notional_at_alert
FROM (
    SELECT *,
        sum(notional) OVER (PARTITION BY user_address, coin, oid, direction ORDER BY time) AS so_far
    FROM smart_opens
)
WHERE so_far > 1000000
GROUP BY ALL
