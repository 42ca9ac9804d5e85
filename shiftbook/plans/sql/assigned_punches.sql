-- needs: stage_punches, authorised_work_days
SELECT master_ou, p.*
FROM stage_punches p JOIN authorised_work_days USING (employee_code, attendance_date)
