-- needs: measured_days
SELECT master_ou, code AS employee_code, day AS attendance_date, time_in AS attendance_in_time,
       time_out AS attendance_out_time, shift_code,
       regular_hours, ot_hours, late_hours, early_hours, exception_status
FROM measured_days
WHERE batch = 'usable'
