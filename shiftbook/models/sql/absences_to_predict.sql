-- The days that get an absence risk, and what really happened on them.
-- needs: attendance_record
SELECT master_ou, code AS employee_code, day AS schedule_date, absent
FROM attendance_record
WHERE day >= DATE '2024-04-01'
