-- uses: class_leaderboards
SELECT trader_type,
    count(*) AS traders,
    sum(trades)::BIGINT AS total_trades,
    round(sum(volume), 2) AS total_volume,
    round(sum(net_pnl), 2) AS total_pnl,
    round(avg(trades)) AS avg_trades,
    round(avg(volume)::DECIMAL(38, 5))::DOUBLE AS avg_volume,
    round(avg(net_pnl)::DECIMAL(38, 6), 2)::DOUBLE AS avg_pnl,
    round(avg(edge_bps)::DECIMAL(38, 9), 2)::DOUBLE AS avg_edge_bps,
    round(avg(sharpe)::DECIMAL(38, 9), 2)::DOUBLE AS avg_sharpe,
    round(avg(maker_pct)::DECIMAL(38, 9), 1)::DOUBLE AS avg_maker_pct,
    round(avg(win_rate)::DECIMAL(38, 9), 1)::DOUBLE AS avg_win_rate
FROM class_leaderboards
WHERE trader_type != 'LIQUIDATOR'
GROUP BY trader_type
