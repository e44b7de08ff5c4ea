-- uses: profiles_by_day
SELECT * EXCLUDE (day), day AS last_day
FROM profiles_by_day
QUALIFY day = max(day) OVER (PARTITION BY user_address)
