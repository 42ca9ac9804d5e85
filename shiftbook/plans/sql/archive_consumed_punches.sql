-- needs: checked_rows, authorised_work_days, stored_days
WITH fates AS (
    SELECT file_name1, CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM punch_files f WHERE f.file_name1 = p.file_name1 AND consumed_at IS NOT NULL
        ) THEN 'waiting'
        WHEN EXISTS (
            SELECT 1 FROM failures f
            WHERE [f.empcode, f.attendance_date, f.attendance_time, f.io_flag, f.file_name1]
                IS NOT DISTINCT FROM [p.employee_code, p.attendance_date, p.attendance_time, p.io_flag, p.file_name1]
        ) THEN 'logged'
        WHEN err_id IS NULL AND NOT EXISTS (
            SELECT 1 FROM authorised_work_days w WHERE w.employee_code = p.code AND w.attendance_date = p.day
        ) THEN 'ignored'
        WHEN usable AND EXISTS (
            SELECT 1 FROM stored_days t
            WHERE t.employee_code = p.code AND t.tmsht_date = p.day
              AND p.punched_at BETWEEN tmsht_from_date AND tmsht_to_date
        ) THEN 'merged'
        ELSE 'lost'
    END AS fate
    FROM checked_rows p
    WHERE origin = 'landing'
)
SELECT file_name1, count(*) AS landed_rows,
       count(*) FILTER (fate = 'waiting') AS waiting_rows, count(*) FILTER (fate = 'logged') AS logged_rows,
       count(*) FILTER (fate = 'ignored') AS ignored_rows, count(*) FILTER (fate = 'merged') AS merged_rows,
       count(*) FILTER (fate = 'lost') AS lost_rows
FROM fates
GROUP BY file_name1
