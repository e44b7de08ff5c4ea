-- uses: rollup_changes
WITH modes AS (
    SELECT *,
        unnest(['scheduled', 'manual']) AS mode,
        unnest([day + 86400000 <= newest - 3600000, true])
            AND day >= newest - 604800000 AS refreshed
    FROM rollup_changes
)
SELECT mode, rollup_name, day,
    if(refreshed, rows_after, rows_before) AS row_count,
    if(refreshed, fills_after, fills_before) AS fill_count,
    if(refreshed, volume_after, volume_before)::DOUBLE AS volume
FROM modes
WHERE refreshed OR rows_before > 0
