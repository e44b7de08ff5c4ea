-- uses: profiles
SELECT coalesce(trader_type, 'ALL') AS trader_type, count(*) AS traders,
    round(sum(total_volume))::DOUBLE AS volume, round(sum(net_pnl), 2)::DOUBLE AS pnl,
    count(*) FILTER (net_pnl > 0) AS profitable,
    round((100 * profitable / traders)::DECIMAL(38, 9), 1)::DOUBLE AS profitable_pct
FROM profiles
WHERE total_volume > 1000
GROUP BY ROLLUP (profiles.trader_type)
HAVING count(*) > 0
