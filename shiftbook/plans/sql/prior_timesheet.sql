-- needs: stored_days, stage_punches
SELECT prim_guid, master_ou, employee_code, tmsht_date AS attendance_date,
       tmsht_from_date, tmsht_to_date
FROM stored_days t
SEMI JOIN stage_punches p ON p.employee_code = t.employee_code AND p.attendance_date = t.tmsht_date
