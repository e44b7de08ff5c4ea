WITH keys AS (
    SELECT *, string_split(object_key, '/') AS parts, if(parts[2] = 'hourly', 3, 2) AS date_part,
        regexp_extract(parts[date_part], '^(\d{8}|\d{4}-\d\d-\d\d)') AS date_text,
        try_cast(regexp_extract(parts[date_part + 1], '^\d+') AS INT) AS number
    FROM archive_listing
    WHERE ends_with(object_key, '.lz4')
)
SELECT object_key, parts[1] AS dataset, array_to_string(parts[-2:], '/') AS file_id,
    try_cast(regexp_replace(date_text, '^(\d{4})(\d\d)', '\1-\2-') AS DATE) AS file_date,
    CASE
        WHEN file_date IS NOT NULL AND (date_part = 3 OR dataset = 'market_data') AND number < 24
        THEN number
    END AS file_hour,
    size_bytes
FROM keys
