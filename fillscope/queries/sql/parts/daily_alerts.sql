-- uses: confluence_alerts, fresh_wallet_accumulation, whale_opens
SELECT 'CONFLUENCE' AS alert_type, coin, day, long_volume AS notional
FROM confluence_alerts
WHERE is_alert
UNION ALL
SELECT 'FRESH_WALLET', coin, day, fresh_volume FROM fresh_wallet_accumulation
UNION ALL
SELECT 'WHALE', coin, first_time // 86400000 * 86400000, sum(notional) FROM whale_opens GROUP BY ALL
