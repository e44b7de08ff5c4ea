-- uses: typed_fills, profiles
SELECT typed_fills.*, trader_type,
    if(dir ^@ 'Open Long', notional, 0) AS opened_long,
    if(dir ^@ 'Open Short', notional, 0) AS opened_short
FROM typed_fills JOIN profiles USING (user_address)
