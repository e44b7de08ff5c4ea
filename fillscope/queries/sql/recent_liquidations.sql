-- uses: liquidation_details
SELECT time, coin, user_address AS liquidator,
    price::DOUBLE AS price, size::DOUBLE AS size, notional::DOUBLE AS notional,
    json_extract_string(details, '$.liquidatedUser') AS liquidated_user,
    json_extract_string(details, '$.markPx') AS mark_price,
    json_extract_string(details, '$.method') AS method
FROM liquidation_details
