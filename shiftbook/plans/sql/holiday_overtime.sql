-- needs: daily_measures
SELECT master_ou, employee_code, attendance_date, regular_hours, ot_hours, late_hours, early_hours
FROM daily_measures
WHERE attendance_date IN (SELECT holiday_date FROM holidays)
