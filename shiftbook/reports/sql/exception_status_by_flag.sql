-- needs: planned_days, stage_punches, stored_days
WITH flagged AS (
    SELECT employee_code AS code, attendance_date AS day,
           min(attendance_date_time) FILTER (io_flag = 'IN') AS first_in,
           max(attendance_date_time) FILTER (io_flag = 'OUT') AS last_out
    FROM stage_punches
    GROUP BY ALL
), prior AS (
    SELECT employee_code AS code, tmsht_date AS day,
           min(tmsht_from_date) AS stored_in, max(tmsht_to_date) AS stored_out
    FROM stored_days
    GROUP BY ALL
)
SELECT master_ou, code AS employee_code, day AS attendance_date, shift_code,
       least(first_in, stored_in) AS attendance_in_time,
       greatest(last_out, stored_out) AS attendance_out_time,
       CASE WHEN coalesce(attendance_in_time, attendance_out_time) IS NULL AND shift_code <> 'OFF'
                THEN 'EXAB'
            WHEN attendance_out_time IS NULL OR attendance_out_time = attendance_in_time THEN 'EXMO'
            WHEN attendance_in_time IS NULL THEN 'EXMI'
            ELSE 'EXOK' END AS exception_status
FROM planned_days LEFT JOIN flagged USING (code, day) LEFT JOIN prior USING (code, day)
