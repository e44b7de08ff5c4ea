SELECT (row_number() OVER (ORDER BY count(*) DESC, dir NULLS LAST))::INT AS rank, dir,
    count(*) AS fills
FROM fills
GROUP BY dir
