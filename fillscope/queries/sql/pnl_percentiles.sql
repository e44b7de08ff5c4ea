-- uses: profiles
WITH found AS (
    SELECT quantile_cont(net_pnl::DOUBLE, [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]) AS exact
    FROM profiles
)
SELECT p[1] AS p1, p[2] AS p10, p[3] AS p25, p[4] AS p50, p[5] AS p75, p[6] AS p90, p[7] AS p99
FROM (SELECT [round(x::DECIMAL(38, 9), 2)::DOUBLE FOR x IN exact] AS p FROM found)
