-- uses: daily_trend
SELECT round(avg(fills)) AS avg_daily_fills, round(avg(traders)) AS avg_daily_traders,
    round(avg(volume)) AS avg_daily_volume, max(volume) AS max_daily_volume,
    arg_max(cumulative_pnl, day) AS total_pnl
FROM daily_trend
