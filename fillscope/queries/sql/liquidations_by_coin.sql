-- uses: coin_days
SELECT coin, (row_number() OVER (ORDER BY sum(liquidation_volume) DESC, coin))::INT AS rank,
    sum(liquidation_count)::BIGINT AS liquidations,
    round(sum(liquidation_volume), 2)::DOUBLE AS liq_volume,
    round(sum(volume), 2)::DOUBLE AS total_volume,
    round((100 * sum(liquidation_volume) / nullif(sum(volume), 0))::DECIMAL(38, 9), 2)::DOUBLE
        AS liq_pct
FROM coin_days
GROUP BY coin
HAVING liquidations > 0
QUALIFY rank <= 20
