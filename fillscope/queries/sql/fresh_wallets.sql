-- uses: shown_profiles
WITH compared AS (
    SELECT *, (exact.last_day - exact.first_day) / 86400000 AS days_active,
        exact.total_volume / avg(exact.total_volume) OVER () AS times_mean
    FROM shown_profiles
)
SELECT user_address,
    (row_number() OVER (ORDER BY exact.total_volume DESC, user_address))::INT AS rank,
    trader_type, days_active, trades, volume, net_pnl, round(times_mean, 1) AS volume_vs_avg
FROM compared
WHERE days_active <= 7 AND times_mean > 2
QUALIFY rank <= 20
