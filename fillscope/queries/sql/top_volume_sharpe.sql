-- uses: population_sharpe
SELECT user_address, (row_number() OVER (ORDER BY total_volume DESC, user_address))::INT AS rank,
    trading_days, total_volume, total_pnl, sharpe
FROM population_sharpe
QUALIFY rank <= 1000
