-- needs: stage_punches, stored_days
SELECT p.employee_code, attendance_date,
       least(min(attendance_date_time), min(tmsht_from_date)) AS attendance_in_time,
       greatest(max(attendance_date_time), max(tmsht_to_date)) AS attendance_out_time,
       count(DISTINCT prim_guid) AS stored_rows
FROM stage_punches p
LEFT JOIN stored_days t ON t.employee_code = p.employee_code AND tmsht_date = attendance_date
GROUP BY p.employee_code, attendance_date
