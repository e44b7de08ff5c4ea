-- uses: profiles
SELECT
    [
        '< -$100K', '-$100K to -$10K', '-$10K to -$1K', '-$1K to $0',
        '$0 to $1K', '$1K to $10K', '$10K to $100K', '> $100K'
    ][1 + len([cut FOR cut IN [-100000, -10000, -1000, 0, 1000, 10000, 100000] IF cut <= net_pnl])]
        AS pnl_bucket,
    count(*) AS traders,
    round(sum(total_volume))::DOUBLE AS total_volume,
    round(sum(net_pnl), 2)::DOUBLE AS total_pnl
FROM profiles
GROUP BY pnl_bucket
