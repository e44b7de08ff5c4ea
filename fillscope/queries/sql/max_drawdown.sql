-- uses: profiles_by_day
WITH falls AS (
    SELECT user_address, day,
        greatest(0, max(realized_pnl) OVER (PARTITION BY user_address ORDER BY day)) AS peak,
        peak - realized_pnl AS fall,
        arg_max(realized_pnl, day) OVER (PARTITION BY user_address) AS final_pnl
    FROM profiles_by_day
)
SELECT user_address, fall::DOUBLE AS max_drawdown, if(fall > 0, day, NULL) AS trough_day,
    if(fall > 0, peak, NULL)::DOUBLE AS peak_pnl, final_pnl::DOUBLE AS final_pnl
FROM falls
QUALIFY row_number() OVER (PARTITION BY user_address ORDER BY fall DESC, day) = 1
