-- needs: stage_punches, authorised_assignments
SELECT DISTINCT master_ou, employee_code, attendance_date, punch_count
FROM (SELECT employee_code, attendance_date, count(*) AS punch_count FROM stage_punches GROUP BY ALL)
JOIN authorised_assignments USING (employee_code)
WHERE attendance_date BETWEEN valid_from AND coalesce(valid_to, attendance_date)
