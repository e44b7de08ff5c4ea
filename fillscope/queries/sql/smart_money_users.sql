-- uses: profiles
SELECT user_address FROM profiles WHERE trader_type = 'SMART_DIRECTIONAL'
