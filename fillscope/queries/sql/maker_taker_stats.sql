SELECT count(*) FILTER (NOT crossed) AS maker_fills, count(*) FILTER (crossed) AS taker_fills,
    count(*) AS total_fills,
    round((100 * maker_fills / total_fills)::DECIMAL(38, 9), 2)::DOUBLE AS maker_pct,
    round((100 * taker_fills / total_fills)::DECIMAL(38, 9), 2)::DOUBLE AS taker_pct
FROM fills
