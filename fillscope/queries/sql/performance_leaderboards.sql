-- uses: shown_profiles
WITH entries AS (
    SELECT 'winners' AS board, exact.net_pnl::DOUBLE AS score, * FROM shown_profiles
    UNION ALL SELECT 'losers', -exact.net_pnl, * FROM shown_profiles
    UNION ALL SELECT 'volume', exact.total_volume, * FROM shown_profiles
    UNION ALL SELECT 'edge', exact.mtm_tv, * FROM shown_profiles WHERE exact.total_volume > 100000
)
SELECT board,
    (row_number() OVER (PARTITION BY board ORDER BY score DESC, user_address))::INT AS rank,
    user_address, trader_type, trades, volume, net_pnl, maker_pct, win_rate, edge_bps, sharpe
FROM entries
QUALIFY rank <= 20
