-- needs: measured_days, stored_days
SELECT prim_guid, m.shift_code AS shift, m.regular_hours, m.ot_hours, m.late_hours, m.early_hours,
       m.exception_status,
       list_sort(list_distinct([
           CASE WHEN m.shift_code IS DISTINCT FROM t.shift THEN 'shift' END,
           CASE WHEN m.regular_hours IS DISTINCT FROM t.regular_hours THEN 'regular_hours' END,
           CASE WHEN m.ot_hours IS DISTINCT FROM t.ot_hours THEN 'ot_hours' END,
           CASE WHEN m.late_hours IS DISTINCT FROM t.late_hours THEN 'late_hours' END,
           CASE WHEN m.early_hours IS DISTINCT FROM t.early_hours THEN 'early_hours' END,
           CASE WHEN m.exception_status IS DISTINCT FROM t.exception_status
                THEN 'exception_status' END
       ])) AS changed_columns
FROM measured_days m JOIN stored_days t USING (prim_guid)
WHERE m.master_ou IS NOT NULL AND code IS NOT NULL AND day IS NOT NULL
  AND time_in IS NOT NULL AND time_out IS NOT NULL AND len(changed_columns) > 0
