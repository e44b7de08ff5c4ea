-- uses: smart_money_positions, top_coins
SELECT * FROM smart_money_positions
WHERE coin = (SELECT coin FROM top_coins WHERE rank = 1)
QUALIFY row_number() OVER (ORDER BY hour DESC) <= 24
