SELECT regexp_replace(file_id, '/([0-9])-', '/0\1-') AS padded_id,
    count(*) AS entries, sum(rows_loaded)::BIGINT AS ledger_rows
FROM load_progress
GROUP BY ALL
