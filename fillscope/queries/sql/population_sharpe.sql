-- uses: trader_days
SELECT user_address, count(*) AS trading_days, sum(volume)::DOUBLE AS total_volume,
    sum(realized_pnl)::DOUBLE AS total_pnl,
    if(
        count(DISTINCT realized_pnl) = 1,
        0,
        avg(realized_pnl) / stddev_pop(realized_pnl) * sqrt(365)
    ) AS sharpe
FROM trader_days
GROUP BY user_address
