-- needs: authorised_work_days
SELECT master_ou, employee_code, attendance_date,
       EXISTS (SELECT 1 FROM holidays WHERE holiday_date = attendance_date) AS is_holiday
FROM authorised_work_days
