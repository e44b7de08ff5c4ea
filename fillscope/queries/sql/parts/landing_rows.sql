-- The landing rows of one spelling per file, and whether each whole file is valid.
WITH spelled AS (
    SELECT *, regexp_replace(file_id, '/([0-9])-', '/0\1-') AS padded_id
    FROM landing_fills
    QUALIFY length(file_id) = max(length(file_id)) OVER (PARTITION BY padded_id)
)
SELECT *,
    bool_and(
        coalesce(length(side) = 1, false)
        AND time IS NOT NULL AND "user" IS NOT NULL AND coin IS NOT NULL
        AND px IS NOT NULL AND sz IS NOT NULL
        AND list_bool_and([
            coalesce(regexp_full_match(text, '-?[0-9]{1,12}(\.[0-9]{1,8})?'), true)
            FOR text IN [px, sz, startPosition, closedPnl, fee, builderFee]
        ])
    ) OVER (PARTITION BY padded_id) AS valid
FROM spelled
