-- uses: profiles
SELECT user_address, row_number() OVER (ORDER BY round(sharpe_ratio, 6) DESC, user_address) AS rank,
    net_pnl::DOUBLE AS net_pnl, sharpe_ratio, win_rate, total_volume::DOUBLE AS total_volume,
    trading_days
FROM profiles
WHERE trader_type = 'SMART_DIRECTIONAL' AND trading_days >= 14
