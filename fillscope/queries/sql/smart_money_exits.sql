-- uses: smart_fills
SELECT coin, hour, closed::DOUBLE AS closing_volume, opened::DOUBLE AS opening_volume,
    exiting_traders
FROM (
    SELECT coin, hour,
        sum(if(dir ^@ 'Close', notional, 0)) AS closed,
        sum(if(dir ^@ 'Open', notional, 0)) AS opened,
        count(DISTINCT user_address) FILTER (dir ^@ 'Close') AS exiting_traders
    FROM smart_fills
    GROUP BY ALL
)
WHERE closed > 2 * opened
