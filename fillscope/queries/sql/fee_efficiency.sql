-- uses: profiles
SELECT trader_type, count(*) AS traders,
    round(sum(fees_paid), 2)::DOUBLE AS total_fees,
    round(sum(net_pnl), 2)::DOUBLE AS total_pnl,
    round(100 * sum(fees_paid) / nullif(abs(sum(net_pnl)), 0), 1) AS fees_pct_of_pnl,
    round(avg(10000 * fees_paid / nullif(total_volume, 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS avg_fee_bps
FROM profiles
GROUP BY trader_type
