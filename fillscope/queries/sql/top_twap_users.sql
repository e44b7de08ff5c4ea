-- uses: profiles
SELECT user_address, (row_number() OVER (ORDER BY twap_volume DESC, user_address))::INT AS rank,
    trader_type, twap_fills, total_fills,
    round((100 * twap_fills / total_fills)::DECIMAL(38, 9), 1)::DOUBLE AS twap_pct,
    round(twap_volume, 2)::DOUBLE AS twap_volume, round(net_pnl, 2)::DOUBLE AS net_pnl
FROM profiles
WHERE twap_fills > 0
QUALIFY rank <= 15
