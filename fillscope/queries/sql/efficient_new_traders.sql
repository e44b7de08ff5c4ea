-- uses: new_smart_money
SELECT address, (row_number() OVER (ORDER BY volume, address))::INT AS rank,
    db_pnl, volume, days, sharpe
FROM new_smart_money
WHERE is_new
QUALIFY rank <= 20
