-- uses: profiles
WITH features AS (
    SELECT user_address, ln(total_volume) AS log_volume, maker_pct, win_rate,
        mtm_tv * 10000 AS edge_bps, net_pnl::DOUBLE AS net_pnl
    FROM profiles
    WHERE total_volume > 10000 AND total_fills >= 10 AND win_rate IS NOT NULL
)
SELECT *,
    coalesce(
        (COLUMNS(* EXCLUDE user_address) - avg(COLUMNS(* EXCLUDE user_address)) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE user_address)) OVER (), 0),
        0
    ) AS "z_\0"
FROM features
