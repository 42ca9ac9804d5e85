-- needs: measured_days
SELECT master_ou, code AS employee_code, day AS attendance_date, shift_code, shift_end,
       time_out AS attendance_out_time,
       (date_diff('second', time_out, shift_end) // 60)::INT AS early_minutes
FROM measured_days
WHERE batch = 'usable' AND shift_minutes > 0 AND time_out > time_in
  AND time_out < shift_end - to_minutes(tolerance_minutes)
