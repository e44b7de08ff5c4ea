-- Fills with exact amounts, their day and their hour.
SELECT *,
    time // 86400000 * 86400000 AS day,
    epoch_ms(time // 3600000 * 3600000) AS hour,
    px::DECIMAL(20, 8) AS price,
    sz::DECIMAL(20, 8) AS size,
    px::DECIMAL(20, 8) * sz::DECIMAL(20, 8) AS notional,
    coalesce(closed_pnl::DECIMAL(20, 8), 0) AS pnl,
    coalesce(fee::DECIMAL(20, 8), 0) AS exchange_fee,
    coalesce(builder_fee::DECIMAL(20, 8), 0) AS front_end_fee
FROM fills
