-- uses: rollup_changes
SELECT rollup_name, day, rows_after AS row_count, fills_after AS fill_count,
    volume_after::DOUBLE AS volume,
    rows_after - rows_before AS rows_added, fills_after - fills_before AS fills_added
FROM rollup_changes
