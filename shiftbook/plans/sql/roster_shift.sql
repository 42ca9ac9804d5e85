-- needs: authorised_work_days, roster_entries
SELECT d.master_ou, employee_code, attendance_date, min(shift_code) AS shift_code
FROM authorised_work_days d
LEFT JOIN roster_entries r
  ON r.master_ou = d.master_ou AND code = employee_code AND day = attendance_date
GROUP BY ALL
