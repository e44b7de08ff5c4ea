-- uses: profiles
SELECT
    ['0-30%', '30-50%', '50-70%', '70-90%', '90-100%']
        [1 + len([cut FOR cut IN [0.3, 0.5, 0.7, 0.9] IF cut <= maker_pct])] AS maker_bucket,
    count(*) AS traders,
    round(sum(total_volume))::DOUBLE AS total_volume,
    round(sum(net_pnl), 2)::DOUBLE AS total_pnl,
    round(avg(net_pnl)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pnl,
    count(*) FILTER (net_pnl > 0) AS profitable_count,
    round((100 * profitable_count / traders)::DECIMAL(38, 9), 1)::DOUBLE AS profitable_pct
FROM profiles
GROUP BY maker_bucket
