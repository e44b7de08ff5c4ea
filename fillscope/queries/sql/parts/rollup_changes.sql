-- Each rollup's days before and after the next load.
-- uses: typed_fills, loaded_rows
WITH all_fills AS (
    SELECT true AS old, time, day, user_address, coin, builder, notional FROM typed_fills
    UNION ALL
    SELECT false, time, day, user_address, coin, builder, notional FROM loaded_rows
), keyed AS (
    SELECT *,
        unnest(['trader_daily', 'coin_daily', 'builder_daily']) AS rollup_name,
        unnest([user_address, coin, coalesce(builder, 'direct')]) AS key
    FROM all_fills
)
SELECT rollup_name, day, (SELECT max(time) FROM all_fills) AS newest,
    count(DISTINCT key) FILTER (old) AS rows_before, count(DISTINCT key) AS rows_after,
    count(*) FILTER (old) AS fills_before, count(*) AS fills_after,
    sum(notional) FILTER (old) AS volume_before, sum(notional) AS volume_after
FROM keyed
GROUP BY rollup_name, day
