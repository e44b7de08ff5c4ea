-- uses: smart_fills
SELECT user_address, coin, oid, if(dir ^@ 'Open Long', 'LONG', 'SHORT') AS direction, time, notional
FROM smart_fills
WHERE oid IS NOT NULL AND (dir ^@ 'Open Long' OR dir ^@ 'Open Short')
