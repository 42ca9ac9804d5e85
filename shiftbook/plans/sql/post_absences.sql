-- needs: attendance_record, stored_days
SELECT master_ou, code AS employee_code, day AS tmsht_date, shift_code AS shift,
       'EXAB' AS exception_status, 'AUTH' AS timesheet_status,
       'BE' AS createdby, DATE '2024-05-03' AS createddate
FROM attendance_record r
ANTI JOIN stored_days t ON t.master_ou = r.master_ou AND t.employee_code = code AND t.tmsht_date = day
WHERE absent AND day < DATE '2024-05-03'
