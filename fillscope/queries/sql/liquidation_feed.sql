-- uses: liquidation_details
SELECT
    (row_number() OVER (ORDER BY time DESC, user_address, coin, px, sz, liquidation))::INT AS rank,
    epoch_ms(time // 1000 * 1000) AS ts, user_address AS liquidator, coin, px AS price, sz AS size,
    round(notional, 2)::DOUBLE AS notional,
    json_extract_string(details, '$.liquidatedUser') AS liquidated_user,
    json_extract_string(details, '$.method') AS method
FROM liquidation_details
WHERE liquidation != '' AND time > (SELECT max(time) FROM fills) - 7 * 86400000
QUALIFY rank <= 20
