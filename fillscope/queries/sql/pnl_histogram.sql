-- uses: profiles
WITH typical AS (
    SELECT net_pnl FROM profiles WHERE abs(net_pnl) <= 50000
), bins AS (
    SELECT unnest(range(1, 51))::INT AS bin,
        min(net_pnl) - if(min(net_pnl) = max(net_pnl), 0.5, 0) AS low,
        if(min(net_pnl) = max(net_pnl), 1, max(net_pnl) - min(net_pnl)) AS width,
        median(net_pnl::DOUBLE) AS median_pnl
    FROM typical
    HAVING count(*) > 0
)
SELECT bin,
    (50 * low + width * (bin - 1)) / 50 AS lower_edge,
    (50 * low + width * bin) / 50 AS upper_edge,
    (
        SELECT count(*) FROM typical
        WHERE 50 * (net_pnl - low) >= width * (bin - 1)
            AND (50 * (net_pnl - low) < width * bin OR bin = 50)
    ) AS traders,
    median_pnl
FROM bins
