-- Every due day, and whether it went unattended.
-- needs: planned_days, authorised_assignments, attended_days
SELECT master_ou, code, day, shift_code,
       NOT EXISTS (SELECT 1 FROM attended_days s WHERE s.code = p.code AND s.day = p.day) AS absent
FROM planned_days p
WHERE shift_code <> 'OFF'
  AND NOT EXISTS (SELECT 1 FROM holidays WHERE holiday_date = day)
  AND EXISTS (
      SELECT 1 FROM authorised_assignments a
      WHERE a.master_ou = p.master_ou AND a.employee_code = code
        AND day BETWEEN valid_from AND coalesce(valid_to, day)
  )
