-- needs: authorised_work_days, day_shifts
SELECT d.master_ou, employee_code, attendance_date, shift_code, shift_source,
       shift_start, shift_end, shift_minutes, tolerance_minutes
FROM authorised_work_days d
JOIN day_shifts s
  ON s.master_ou IS NOT DISTINCT FROM d.master_ou AND code = employee_code AND day = attendance_date
