-- uses: coin_days
SELECT coin, (row_number() OVER (ORDER BY sum(volume) DESC, coin))::INT AS rank,
    sum(fill_count)::BIGINT AS fills, sum(unique_traders)::BIGINT AS trader_days,
    round(sum(volume), 2)::DOUBLE AS volume,
    round(sum(buy_volume), 2)::DOUBLE AS buy_volume,
    round(sum(sell_volume), 2)::DOUBLE AS sell_volume,
    round((sum(buy_volume) / nullif(sum(sell_volume), 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS buy_sell_ratio
FROM coin_days
GROUP BY coin
QUALIFY rank <= 20
