-- uses: landing_rows, ledger
WITH sources AS (
    SELECT padded_id, count(*) AS source_rows,
        count(*) FILTER (EXISTS (
            SELECT 1 FROM fills AS f
            WHERE f.time = l.time AND f.user_address = l."user" AND f.coin = l.coin
                AND f.side = l.side AND f.tid IS NOT DISTINCT FROM l.tid
        )) AS rows_found
    FROM landing_rows AS l
    GROUP BY padded_id
)
SELECT padded_id AS file_id, source_rows, rows_found, ledger_rows,
    CASE
        WHEN entries IS NULL THEN 'pending'
        WHEN entries = 2 THEN 'loaded_twice'
        WHEN source_rows IS NULL THEN 'source_gone'
        WHEN source_rows = rows_found AND source_rows = ledger_rows THEN 'ok'
        ELSE 'mismatch'
    END AS status
FROM sources FULL JOIN ledger USING (padded_id)
