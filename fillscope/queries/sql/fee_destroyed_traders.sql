-- uses: shown_profiles
SELECT user_address, (row_number() OVER (ORDER BY exact.fees_paid DESC, user_address))::INT AS rank,
    trader_type, trades, volume, fees, net_pnl,
    round((100 * exact.fees_paid / nullif(abs(exact.net_pnl), 0))::DECIMAL(38, 9), 1)::DOUBLE
        AS fees_pct_of_pnl
FROM shown_profiles
WHERE exact.fees_paid > abs(exact.net_pnl) AND exact.total_volume > 10000
QUALIFY rank <= 20
