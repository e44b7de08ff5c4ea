-- uses: profiles
WITH classes AS (
    SELECT trader_type,
        count(*) AS num_traders,
        round(avg(total_fills)) AS avg_trades,
        round(avg(total_volume))::DOUBLE AS avg_volume,
        round(sum(total_volume))::DOUBLE AS total_volume,
        round(sum(net_pnl), 2)::DOUBLE AS total_pnl,
        round(avg(net_pnl)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pnl,
        round(avg(100 * maker_pct)::DECIMAL(38, 9), 1)::DOUBLE AS avg_maker_pct,
        round(avg(100 * win_rate)::DECIMAL(38, 9), 1)::DOUBLE AS avg_win_rate,
        round(avg(10000 * mtm_tv)::DECIMAL(38, 9), 2)::DOUBLE AS avg_edge_bps
    FROM profiles
    GROUP BY trader_type
)
SELECT *, round(100 * total_volume / nullif(sum(total_volume) OVER (), 0), 1) AS volume_share_pct
FROM classes
