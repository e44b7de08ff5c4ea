-- uses: smart_hours
SELECT coin, hour, longs::DOUBLE AS smart_long_volume, shorts::DOUBLE AS smart_short_volume,
    traders AS smart_trader_count
FROM smart_hours
