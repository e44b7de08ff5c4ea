-- uses: smart_hours
WITH entries AS (
    SELECT 'recent' AS feed, * FROM smart_hours
    UNION ALL
    SELECT 'whale', * FROM smart_hours WHERE longs + shorts >= 500000
)
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY hour DESC, coin))::INT AS rank,
    hour, coin, traders,
    round(longs, 2)::DOUBLE AS long_volume, round(shorts, 2)::DOUBLE AS short_volume,
    round(longs + shorts, 2)::DOUBLE AS total_notional,
    ['NET SHORT', 'NEUTRAL', 'NET LONG'][2 + sign(longs - shorts)] AS direction
FROM entries
QUALIFY rank <= 30
