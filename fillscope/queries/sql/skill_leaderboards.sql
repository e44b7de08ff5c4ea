-- uses: shown_profiles
WITH entries AS (
    SELECT 'high_win_rate' AS board, exact.net_pnl::DOUBLE AS score, * FROM shown_profiles
    WHERE exact.win_rate >= 0.6 AND exact.total_volume > 100000
    UNION ALL
    SELECT 'sharpe', round(exact.sharpe_ratio, 6), * FROM shown_profiles
    WHERE trading_days >= 10 AND exact.total_volume > 50000
    UNION ALL
    SELECT 'profitable_sharpe', round(exact.sharpe_ratio, 6), * FROM shown_profiles
    WHERE trading_days >= 5 AND exact.net_pnl > 0
)
SELECT board,
    (row_number() OVER (PARTITION BY board ORDER BY score DESC, user_address))::INT AS rank,
    user_address, trader_type, trading_days, trades, volume, net_pnl, win_rate, edge_bps, sharpe
FROM entries
QUALIFY rank <= 20
