-- needs: stored_days, stage_punches
SELECT prim_guid, master_ou, t.employee_code, tmsht_date, tmsht_from_date,
       min(attendance_date_time) AS suggested_out,
       (date_diff('second', tmsht_from_date, suggested_out) // 60)::INT AS suggested_minutes
FROM stored_days t
LEFT JOIN (SELECT * FROM stage_punches WHERE io_flag = 'OUT') p
  ON p.employee_code = t.employee_code AND attendance_date_time > tmsht_from_date
 AND attendance_date_time <= tmsht_from_date + INTERVAL 16 HOUR
WHERE exception_status = 'EXMO' AND t.employee_code IS NOT NULL AND tmsht_from_date IS NOT NULL
GROUP BY prim_guid, master_ou, t.employee_code, tmsht_date, tmsht_from_date
