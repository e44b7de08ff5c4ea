-- uses: profiles
SELECT user_address AS address,
    (epoch_ms(first_time) >= TIMESTAMP '2025-08-01') IS TRUE AS is_new,
    round_even((100 * net_pnl)::DOUBLE, 0) / 100 AS db_pnl,
    round(sharpe_ratio, 2) AS sharpe,
    round_even(round(10000 * win_rate, 9), 0) / 10000 AS win_rate,
    round_even((100 * total_volume)::VARCHAR::DOUBLE, 0) / 100 AS volume,
    trading_days AS days,
    if(first_time IS NULL, first_error, NULL) AS error
FROM profiles
LEFT JOIN (
    SELECT user_address, min(time) AS first_time, min(error) AS first_error
    FROM wallet_history
    GROUP BY user_address
) USING (user_address)
WHERE trader_type = 'SMART_DIRECTIONAL' AND trading_days >= 14
