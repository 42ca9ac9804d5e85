-- needs: in_out_intervals, authorised_work_days
SELECT master_ou, employee_code, in_time, out_time
FROM in_out_intervals JOIN authorised_work_days USING (employee_code)
WHERE kind = 'paired' AND attendance_date = in_time::DATE
