-- needs: checked_rows, authorised_work_days, stage_punches, stored_days
WITH fates AS (
    SELECT file_name1,
           CASE WHEN err_id IS NOT NULL THEN 'malformed'
                WHEN NOT usable THEN 'incomplete'
                WHEN NOT EXISTS (
                    SELECT 1 FROM authorised_work_days d
                    WHERE d.employee_code = code AND d.attendance_date = day
                ) THEN 'unassigned'
                ELSE 'applied' END AS fate
    FROM checked_rows
    WHERE origin = 'landing'
), matched AS (
    SELECT * FROM (SELECT *, tmsht_date AS attendance_date FROM stored_days)
    SEMI JOIN authorised_work_days USING (master_ou, employee_code, attendance_date)
), reopened AS (
    SELECT file_name1, count(DISTINCT prim_guid) AS reopened_rows
    FROM stage_punches JOIN matched USING (employee_code, attendance_date)
    GROUP BY file_name1
)
SELECT f.file_name1, count(*) AS landed_rows,
       count(*) FILTER (fate = 'malformed') AS malformed_rows,
       count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
       count(*) FILTER (fate = 'unassigned') AS unassigned_rows,
       count(*) FILTER (fate = 'applied') AS applied_rows,
       coalesce(max(reopened_rows), 0) AS reopened_rows
FROM fates f LEFT JOIN reopened r ON r.file_name1 IS NOT DISTINCT FROM f.file_name1
GROUP BY f.file_name1
