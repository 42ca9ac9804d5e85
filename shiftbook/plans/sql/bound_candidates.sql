-- needs: stage_punches, prior_timesheet
SELECT employee_code, attendance_date, attendance_date_time AS time_in,
       attendance_date_time AS time_out, true AS is_punch
FROM stage_punches
UNION ALL
SELECT employee_code, attendance_date, tmsht_from_date, tmsht_to_date, false
FROM prior_timesheet
