-- uses: smart_coins
WITH scored AS (
    SELECT *,
        (trader_hours - avg(trader_hours) OVER ())
            / coalesce(nullif(stddev_samp(trader_hours) OVER (), 0), 1) AS z
    FROM smart_coins
)
SELECT coin, (row_number() OVER (ORDER BY opened DESC, coin))::INT AS rank,
    trader_hours, long_volume, short_volume, ls_ratio,
    round(z::DECIMAL(38, 9), 2)::DOUBLE AS trader_zscore,
    CASE WHEN ls_ratio >= 2 THEN 'BULLISH' WHEN ls_ratio <= 0.5 THEN 'BEARISH' END AS signal
FROM scored
WHERE trader_hours >= 3
QUALIFY rank <= 15
