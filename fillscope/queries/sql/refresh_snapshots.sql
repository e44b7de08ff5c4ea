-- uses: profiles, smart_money_users, smart_fills
SELECT 'trader_profiles' AS snapshot_name, 1 AS step, count(*) AS row_count,
    sum(total_volume)::DOUBLE AS total_volume
FROM profiles
UNION ALL SELECT 'smart_money_users', 2, count(*), NULL FROM smart_money_users
UNION ALL SELECT 'dataset_stats', 3, 1, sum(total_volume) FROM profiles
UNION ALL SELECT 'smart_money_daily', 4, count(DISTINCT day), sum(notional) FROM smart_fills
UNION ALL SELECT 'maker_taker_stats', 5, 1, NULL
UNION ALL
SELECT 'trader_type_stats', 6, count(DISTINCT trader_type), sum(total_volume) FROM profiles
