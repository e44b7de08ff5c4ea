-- uses: typed_fills
SELECT coin, (row_number() OVER (ORDER BY sum(notional) DESC, coin))::INT AS rank,
    count(DISTINCT user_address) AS unique_traders, sum(notional) / 2 AS volume,
    count(*) / 2 AS trades
FROM typed_fills
GROUP BY coin
QUALIFY rank <= 10
