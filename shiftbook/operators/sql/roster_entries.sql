SELECT master_ou, rtrim(employee_code, ' ') AS code, schedule_date AS day,
       rtrim(shift_code, ' ') AS shift_code
FROM roster
WHERE master_ou IS NOT NULL AND employee_code IS NOT NULL AND schedule_date IS NOT NULL
