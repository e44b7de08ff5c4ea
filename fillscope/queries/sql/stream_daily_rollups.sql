-- uses: trader_daily, coin_daily, builder_daily
SELECT 'trader_daily' AS rollup_name, day, user_address AS group_key, fill_count,
    unique_coins AS distinct_count, volume, fees_paid AS fees
FROM trader_daily
UNION ALL
SELECT 'coin_daily', day, coin, fill_count, unique_traders, volume, total_fees FROM coin_daily
UNION ALL
SELECT 'builder_daily', day, builder, fill_count, unique_traders, volume, total_fees
FROM builder_daily
