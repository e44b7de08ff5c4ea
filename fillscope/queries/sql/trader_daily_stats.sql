-- uses: typed_fills
SELECT user_address, day, sum(notional)::DOUBLE AS volume, sum(pnl)::DOUBLE AS pnl,
    count(*) AS trades, count(*) FILTER (NOT crossed) / count(*) AS maker_pct
FROM typed_fills
GROUP BY ALL
