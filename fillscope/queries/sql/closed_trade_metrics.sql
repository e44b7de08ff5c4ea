-- uses: rebuilt_trades
SELECT coalesce(user_address, 'ALL') AS user_address,
    count(*) AS trades,
    count(*) FILTER (closed_pnl > 0) / count(*) AS win_rate,
    avg(holding_period_ms) / 3600000 AS avg_hold_hours,
    sum(greatest(closed_pnl, 0))::DOUBLE AS gross_wins,
    sum(greatest(-closed_pnl, 0))::DOUBLE AS gross_losses,
    if(gross_losses = 0, 'Infinity'::DOUBLE, gross_wins / gross_losses) AS profit_factor
FROM rebuilt_trades
GROUP BY ROLLUP (rebuilt_trades.user_address)
HAVING count(*) > 0
