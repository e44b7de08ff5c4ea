-- uses: profiles
SELECT trader_type, count(*) AS traders, count(*) FILTER (net_pnl > 0) AS profitable,
    round((100 * profitable / traders)::DECIMAL(38, 9), 1)::DOUBLE AS profitable_pct,
    round(avg(net_pnl)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pnl,
    round(median(net_pnl::DECIMAL(38, 10)), 2)::DOUBLE AS median_pnl,
    round(min(net_pnl), 2)::DOUBLE AS min_pnl,
    round(max(net_pnl), 2)::DOUBLE AS max_pnl
FROM profiles
GROUP BY trader_type
