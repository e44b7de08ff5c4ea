-- uses: profiles
SELECT user_address, liquidation_pct, maker_pct, mtm_tv, net_pnl::DOUBLE AS net_pnl, sharpe_ratio,
    trader_type
FROM profiles
