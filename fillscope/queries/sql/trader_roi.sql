-- uses: profiles
SELECT user_address, realized_pnl::DOUBLE AS realized_pnl, peak::DOUBLE AS peak_equity,
    if(peak > 0, realized_pnl / peak, NULL) AS roi
FROM profiles
LEFT JOIN (SELECT user_address, max(equity) AS peak FROM wallet_equity GROUP BY ALL)
    USING (user_address)
