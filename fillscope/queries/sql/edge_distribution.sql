-- uses: profiles
SELECT trader_type,
    round(min(edge), 2) AS min_edge_bps,
    round(quantile_cont(edge, 0.25), 2) AS p25_edge_bps,
    round(quantile_cont(edge, 0.5), 2) AS median_edge_bps,
    round(quantile_cont(edge, 0.75), 2) AS p75_edge_bps,
    round(max(edge), 2) AS max_edge_bps
FROM (SELECT trader_type, 10000 * mtm_tv AS edge FROM profiles WHERE total_volume > 10000)
GROUP BY trader_type
