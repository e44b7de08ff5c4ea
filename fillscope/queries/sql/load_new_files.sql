-- uses: landing_rows, ledger, loaded_rows
SELECT padded_id AS file_id,
    CASE WHEN entries > 0 THEN 'skipped' WHEN appended > 0 THEN 'loaded' ELSE 'failed' END
        AS status,
    coalesce(appended, 0) AS rows_loaded, coalesce(notional, 0)::DOUBLE AS volume
FROM (SELECT DISTINCT padded_id FROM landing_rows)
LEFT JOIN ledger USING (padded_id)
LEFT JOIN (
    SELECT padded_id, count(*) AS appended, sum(notional) AS notional FROM loaded_rows GROUP BY ALL
) USING (padded_id)
