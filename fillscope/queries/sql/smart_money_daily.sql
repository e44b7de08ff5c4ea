-- uses: smart_fills
SELECT day, count(DISTINCT user_address) AS trader_count,
    sum(notional)::DOUBLE AS total_volume, sum(pnl)::DOUBLE AS total_pnl,
    count(*) FILTER (dir ^@ 'Open Long') AS long_count,
    count(*) FILTER (dir ^@ 'Open Short') AS short_count,
    count(*) AS fill_count,
    (long_count - short_count) / greatest(long_count + short_count, 1) AS net_bias
FROM smart_fills
GROUP BY day
