-- uses: profiles
SELECT
    ['< 40%', '40-50%', '50-60%', '60-70%', '70%+']
        [1 + len([cut FOR cut IN [0.4, 0.5, 0.6, 0.7] IF cut <= win_rate])] AS win_rate_bucket,
    count(*) AS traders,
    count(*) FILTER (net_pnl > 0) AS profitable,
    round((100 * profitable / traders)::DECIMAL(38, 9), 1)::DOUBLE AS profitable_pct,
    round(avg(net_pnl)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pnl,
    round(sum(net_pnl), 2)::DOUBLE AS total_pnl
FROM profiles
WHERE win_rate IS NOT NULL
GROUP BY win_rate_bucket
