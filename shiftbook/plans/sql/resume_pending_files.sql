-- needs: landed_files, assigned_punches
WITH outcomes AS (
    SELECT file_name1, row_count, err_id,
           CASE WHEN consumed_at IS NOT NULL THEN 'skipped'
                WHEN err_id IS NOT NULL THEN 'failed' ELSE 'merged' END AS outcome
    FROM landed_files LEFT JOIN punch_files USING (file_name1)
), file_days AS (
    SELECT file_name1, count(DISTINCT (master_ou, employee_code, attendance_date)) AS work_days
    FROM assigned_punches
    GROUP BY file_name1
)
SELECT o.file_name1, outcome, row_count, CASE WHEN outcome = 'failed' THEN err_id END AS err_id,
       CASE WHEN outcome = 'merged' THEN coalesce(work_days, 0) ELSE 0 END AS work_days
FROM outcomes o LEFT JOIN file_days d ON d.file_name1 IS NOT DISTINCT FROM o.file_name1
