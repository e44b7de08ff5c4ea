-- uses: profiles
SELECT trader_type, count(*) AS traders,
    sum(twap_fills)::BIGINT AS twap_fills, sum(total_fills)::BIGINT AS total_fills,
    round((100 * sum(twap_fills) / sum(total_fills))::DECIMAL(38, 9), 2)::DOUBLE AS twap_pct,
    round(sum(twap_volume), 2)::DOUBLE AS twap_volume
FROM profiles
WHERE twap_fills > 0
GROUP BY trader_type
