-- uses: typed_fills
SELECT count(*) AS total_fills, count(DISTINCT user_address) AS total_traders,
    count(DISTINCT coin) AS total_coins, sum(notional)::DOUBLE AS total_volume,
    sum(pnl)::DOUBLE AS total_pnl, sum(exchange_fee)::DOUBLE AS total_fees,
    min(day) AS first_day, max(day) AS last_day, (last_day - first_day) / 86400000 AS days_of_data
FROM typed_fills
