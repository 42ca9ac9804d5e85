-- needs: stage_punches
SELECT DISTINCT i.employee_code, i.attendance_date_time AS in_time,
       i.attendance_date_time + INTERVAL 16 HOUR AS deadline
FROM (SELECT * FROM stage_punches WHERE io_flag = 'IN') i
ASOF LEFT JOIN (SELECT * FROM stage_punches WHERE io_flag = 'OUT') o
  ON o.employee_code = i.employee_code AND o.attendance_date_time > i.attendance_date_time
WHERE deadline <= TIMESTAMP '2024-05-03 00:00:00'
  AND coalesce(o.attendance_date_time > deadline, true)
