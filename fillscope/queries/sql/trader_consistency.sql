-- uses: profiles
WITH candidates AS (
    SELECT *, round((100 * profitable_days / trading_days)::DECIMAL(38, 9), 1)::DOUBLE AS pct
    FROM profiles
    WHERE trading_days >= 10 AND net_pnl > 10000
)
SELECT user_address,
    (row_number() OVER (ORDER BY pct DESC, net_pnl DESC, user_address))::INT AS rank,
    trader_type, trading_days, profitable_days, pct AS profitable_day_pct,
    round(net_pnl, 2)::DOUBLE AS net_pnl, round(sharpe_ratio, 2) AS sharpe
FROM candidates
QUALIFY rank <= 20
