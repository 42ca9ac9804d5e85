-- needs: stage_punches
SELECT employee_code, attendance_date, min(attendance_date_time) AS first_in,
       max(attendance_date_time) AS last_out, count(*) AS punch_count,
       (date_diff('second', first_in, last_out) // 60)::INT AS worked_minutes,
       CASE WHEN first_in = last_out THEN 'EXMO' ELSE 'EXOK' END AS exception_status
FROM stage_punches
GROUP BY employee_code, attendance_date
