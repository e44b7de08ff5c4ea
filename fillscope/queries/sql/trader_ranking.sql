-- uses: profiles
SELECT user_address,
    row_number() OVER (ORDER BY net_pnl DESC, user_address) AS best_rank,
    row_number() OVER (ORDER BY net_pnl, user_address) AS worst_rank,
    trader_type, net_pnl::DOUBLE AS net_pnl, total_volume::DOUBLE AS total_volume,
    sharpe_ratio, win_rate, maker_pct, trading_days, total_fills
FROM profiles
WHERE trading_days >= 7
