-- The columns of the streamed timesheet that do not depend on how files are split into batches.
-- needs: merged_rows
SELECT master_ou, employee_code, tmsht_date, tmsht_from_date, tmsht_to_date, shift,
       regular_hours, ot_hours, early_hours, exception_status
FROM merged_rows
WHERE batch = 'accepted' AND (action <> 'inserted' OR master_ou IS NOT NULL)
