-- uses: profiles_by_day
WITH runs AS (
    SELECT user_address, day, trader_type,
        trading_days - row_number() OVER (PARTITION BY user_address, trader_type ORDER BY day)
            AS run
    FROM profiles_by_day
)
SELECT user_address, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY user_address ORDER BY min(day)) AS valid_to,
    trader_type, count(*) AS active_days
FROM runs
GROUP BY user_address, trader_type, run
