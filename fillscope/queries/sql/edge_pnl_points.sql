-- uses: profiles
SELECT user_address, trader_type, mtm_tv * 10000 AS edge_bps, net_pnl::DOUBLE AS net_pnl,
    total_volume::DOUBLE AS total_volume, maker_pct * 100 AS maker_pct
FROM profiles
WHERE total_volume > 10000 AND 20 * abs(realized_pnl) < total_volume AND abs(net_pnl) < 100000
