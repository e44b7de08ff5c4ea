-- uses: smart_coins
SELECT coin, (row_number() OVER (ORDER BY opened DESC, coin))::INT AS rank, trader_hours,
    opened::DOUBLE AS total_open_volume, long_volume, short_volume, ls_ratio
FROM smart_coins
WHERE trader_hours >= 2
QUALIFY rank <= 15
