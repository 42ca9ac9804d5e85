-- needs: authorised_work_days, first_in_last_out
SELECT master_ou, employee_code, attendance_date, attendance_in_time, attendance_out_time
FROM authorised_work_days JOIN first_in_last_out USING (employee_code, attendance_date)
