-- needs: merged_rows
SELECT master_ou, rtrim(employee_code, ' ') AS employee_code, tmsht_date,
       tmsht_from_date, tmsht_to_date, shift,
       regular_hours, ot_hours, late_hours, early_hours, exception_status, action
FROM merged_rows
WHERE batch = 'logged' AND action <> 'kept'
