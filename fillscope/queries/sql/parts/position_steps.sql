-- Opens and closes in order, with the size and the entry time that each leaves behind.
-- uses: typed_fills
WITH steps AS (
    SELECT user_address, coin, time, pnl, dir ^@ 'Close' AS closes,
        if(closes, -size, size) AS change,
        row_number() OVER (
            PARTITION BY user_address, coin ORDER BY time, tid NULLS LAST, closes, size, pnl
        ) AS step
    FROM typed_fills
    WHERE dir ^@ 'Open' OR dir ^@ 'Close'
), summed AS (
    SELECT *, sum(change) OVER (PARTITION BY user_address, coin ORDER BY step) AS total FROM steps
), sized AS (
    SELECT *,
        total - least(0, min(total) OVER (PARTITION BY user_address, coin ORDER BY step)) AS held
    FROM summed
), marked AS (
    SELECT *,
        max(step) FILTER (closes AND held = 0) OVER past AS last_exit,
        max(step) FILTER (NOT closes AND held = change) OVER past AS last_entry,
        max(time) FILTER (NOT closes AND held = change) OVER past AS last_entry_time
    FROM sized
    WINDOW past AS (PARTITION BY user_address, coin ORDER BY step)
)
SELECT *, if(last_entry > coalesce(last_exit, 0), last_entry_time, NULL) AS entry_time FROM marked
