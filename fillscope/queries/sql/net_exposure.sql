-- uses: typed_fills
WITH moved AS (
    SELECT *, start_position::DECIMAL(20, 8) + if(side = 'B', size, -size) AS held
    FROM typed_fills
    WHERE start_position IS NOT NULL
)
SELECT user_address, coin, day, held::DOUBLE AS position, (held * price)::DOUBLE AS exposure
FROM moved
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_address, coin, day
    ORDER BY time DESC, tid DESC NULLS LAST, held DESC, price DESC
)
