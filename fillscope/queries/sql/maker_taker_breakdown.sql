-- uses: maker_taker_stats
SELECT side, fills, round((100 * fills / total_fills)::DECIMAL(38, 9), 1)::DOUBLE AS pct
FROM (
    SELECT total_fills,
        unnest(['Maker', 'Taker']) AS side, unnest([maker_fills, taker_fills]) AS fills
    FROM maker_taker_stats
)
