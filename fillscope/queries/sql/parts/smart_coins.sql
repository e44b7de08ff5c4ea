-- uses: smart_hours
SELECT coin,
    sum(traders)::BIGINT AS trader_hours,
    sum(longs + shorts) AS opened,
    round(sum(longs), 2)::DOUBLE AS long_volume,
    round(sum(shorts), 2)::DOUBLE AS short_volume,
    round((sum(longs) / nullif(sum(shorts), 0))::DECIMAL(38, 9), 2)::DOUBLE AS ls_ratio
FROM smart_hours
GROUP BY coin
