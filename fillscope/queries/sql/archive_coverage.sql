-- uses: file_manifest
SELECT dataset, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
    min(file_date) AS first_date, max(file_date) AS last_date, count(DISTINCT file_date) AS days,
    last_date - first_date + 1 - days AS missing_days,
    date_diff('hour', min(clock), max(clock)) + 1 - count(DISTINCT clock) AS missing_hours
FROM (SELECT *, file_date + to_hours(file_hour) AS clock FROM file_manifest)
GROUP BY dataset
