-- uses: typed_fills
WITH births AS (
    SELECT user_address, min(time) AS born
    FROM (
        SELECT user_address, time FROM fills UNION ALL SELECT user_address, time FROM wallet_history
    )
    GROUP BY user_address
), days AS (
    SELECT coin, day,
        count(DISTINCT user_address) FILTER (time < born + 604800000) AS fresh_wallets,
        sum(if(time < born + 604800000, notional, 0)) AS fresh
    FROM typed_fills JOIN births USING (user_address)
    GROUP BY ALL
)
SELECT coin, day, fresh_wallets, fresh::DOUBLE AS fresh_volume,
    sum(fresh) OVER whole_coin / count(*) OVER whole_coin AS avg_fresh_volume
FROM days
WINDOW whole_coin AS (PARTITION BY coin)
QUALIFY fresh * count(*) OVER whole_coin > 2 * sum(fresh) OVER whole_coin
