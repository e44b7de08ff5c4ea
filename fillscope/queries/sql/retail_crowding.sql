-- uses: classed_fills
SELECT coin, day, count(DISTINCT user_address) AS retail_traders,
    sum(opened_long)::DOUBLE AS long_volume, sum(opened_short)::DOUBLE AS short_volume,
    sum(opened_long) / sum(notional) AS long_share,
    if(long_share > 0.5, 'LONG', 'SHORT') AS crowded_side
FROM classed_fills
WHERE trader_type = 'RETAIL' AND (dir ^@ 'Open Long' OR dir ^@ 'Open Short')
GROUP BY coin, day
HAVING sum(opened_long) > 4 * sum(opened_short) OR sum(opened_short) > 4 * sum(opened_long)
