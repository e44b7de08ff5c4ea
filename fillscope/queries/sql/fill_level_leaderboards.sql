-- uses: one_sided_traders
WITH entries AS (
    SELECT 'volume' AS board, volume AS score, * FROM one_sided_traders
    UNION ALL SELECT 'net_pnl', net_pnl, * FROM one_sided_traders
    UNION ALL SELECT 'maker_pct', maker_pct, * FROM one_sided_traders WHERE 2 * trades >= 10
    UNION ALL SELECT 'win_rate', win_rate, * FROM one_sided_traders WHERE total_closes >= 5
)
SELECT board,
    (row_number() OVER (PARTITION BY board ORDER BY score DESC, user_address))::INT AS rank,
    * EXCLUDE (board, score, coins_traded)
FROM entries
QUALIFY rank <= 10
