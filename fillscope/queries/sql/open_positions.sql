-- uses: position_steps
SELECT user_address, coin, held::DOUBLE AS size, entry_time
FROM position_steps
QUALIFY step = max(step) OVER (PARTITION BY user_address, coin) AND entry_time IS NOT NULL
