-- The rows that the next load appends.
-- uses: landing_rows, ledger
SELECT padded_id, time, time // 86400000 * 86400000 AS day, "user" AS user_address, coin, builder,
    try_cast(px AS DECIMAL(20, 8)) * try_cast(sz AS DECIMAL(20, 8)) AS notional
FROM landing_rows ANTI JOIN ledger USING (padded_id)
WHERE valid
