-- uses: trader_days
SELECT sum(fill_count)::BIGINT AS total_fills,
    count(DISTINCT user_address) AS unique_traders,
    max(unique_coins) AS max_daily_coins,
    round(sum(volume), 2)::DOUBLE AS total_volume,
    round(sum(realized_pnl), 2)::DOUBLE AS total_realized_pnl,
    round(sum(fees_paid), 2)::DOUBLE AS total_fees,
    epoch_ms(min(day)) AS first_day,
    epoch_ms(max(day)) AS last_day,
    (max(day) - min(day)) / 86400000 AS days_of_data
FROM trader_days
