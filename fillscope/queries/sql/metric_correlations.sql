-- uses: profiles
WITH metrics AS (
    SELECT user_address,
        unnest(['fills', 'volume', 'pnl', 'maker_pct', 'win_rate', 'edge', 'sharpe', 'fees'])
            AS name,
        unnest([
            total_fills::DOUBLE, total_volume, net_pnl, maker_pct, win_rate, mtm_tv, sharpe_ratio,
            fees_paid
        ]) AS x
    FROM profiles
    WHERE total_volume > 10000 AND win_rate IS NOT NULL
)
SELECT a.name AS metric_a, b.name AS metric_b,
    if(min(a.x) = max(a.x) OR min(b.x) = max(b.x), NULL, corr(a.x, b.x)) AS correlation
FROM metrics AS a JOIN metrics AS b USING (user_address)
GROUP BY ALL
HAVING count(*) > 10
