-- uses: profiles
SELECT trader_type, count(*) AS trader_count,
    sum(net_pnl)::DOUBLE AS total_pnl, sum(total_volume)::DOUBLE AS total_volume,
    avg(sharpe_ratio) AS avg_sharpe, avg(win_rate) AS avg_win_rate, avg(maker_pct) AS avg_maker_pct,
    (row_number() OVER (ORDER BY sum(total_volume) DESC, trader_type))::INT AS volume_rank
FROM profiles
GROUP BY trader_type
