-- needs: planned_days, stage_punches
SELECT master_ou, employee_code, day AS shift_date, shift_code,
       min(attendance_date_time) AS in_time, max(attendance_date_time) AS out_time,
       (date_diff('second', in_time, out_time) // 60)::INT AS worked_minutes,
       nullif(greatest(worked_minutes - (shift_minutes + 1440), 0), 0) AS ot_minutes,
       (CASE WHEN in_time > shift_start + to_minutes(tolerance_minutes)
             THEN date_diff('second', shift_start, in_time) // 60 END)::INT AS late_minutes,
       CASE WHEN in_time = out_time THEN 'EXMO' ELSE 'EXOK' END AS exception_status
FROM planned_days
JOIN stage_punches
  ON employee_code = code AND attendance_date_time >= shift_start - INTERVAL 4 HOUR
 AND attendance_date_time < shift_end + INTERVAL 28 HOUR
WHERE shift_minutes < 0
GROUP BY master_ou, employee_code, day, shift_code, shift_start, shift_minutes, tolerance_minutes
