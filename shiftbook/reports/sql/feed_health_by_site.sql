-- needs: checked_rows, landed_files
WITH landed AS (
    SELECT site_code, date_trunc('week', landed_at)::DATE AS week_start, [p.file_name1] AS file,
           p.err_id, v.err_id IS NOT NULL AS rejected,
           CASE WHEN usable THEN date_diff('second', punched_at, landed_at) // 60 END AS delay
    FROM checked_rows p
    JOIN landed_files v ON v.file_name1 IS NOT DISTINCT FROM p.file_name1
    LEFT JOIN punch_files f ON f.file_name1 = p.file_name1
    WHERE origin = 'landing'
)
SELECT site_code, week_start, count(DISTINCT file) AS files,
       count(DISTINCT file) FILTER (rejected) AS failed_files,
       count(*) AS landed_rows, count(err_id) AS malformed_rows,
       count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (delay > 1440) AS late_rows, median(delay) AS median_delay
FROM landed
GROUP BY site_code, week_start
