-- uses: typed_fills
SELECT day, epoch_ms(day)::DATE AS trade_date, count(*) AS fills,
    count(DISTINCT user_address) AS traders,
    round(sum(notional), 2)::DOUBLE AS volume, round(sum(pnl), 2)::DOUBLE AS pnl,
    (sum(round(sum(pnl), 2)) OVER (ORDER BY day))::DOUBLE AS cumulative_pnl
FROM typed_fills
GROUP BY day
