-- uses: typed_fills
SELECT *,
    if(liquidation ^@ '"', replace(trim(liquidation, '"'), '""', '"'), liquidation) AS text,
    try_cast(text AS JSON) AS details
FROM typed_fills
WHERE liquidation IS NOT NULL
