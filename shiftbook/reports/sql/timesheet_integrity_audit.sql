-- needs: stored_days, authorised_assignments
WITH keyed AS (
    SELECT * FROM stored_days
    WHERE master_ou IS NOT NULL AND employee_code IS NOT NULL AND tmsht_date IS NOT NULL
)
SELECT prim_guid, 'null_key' AS rule FROM stored_days ANTI JOIN keyed USING (prim_guid)
UNION ALL
SELECT prim_guid, 'repeated_key' FROM keyed
QUALIFY count(*) OVER (PARTITION BY master_ou, employee_code, tmsht_date) > 1
UNION ALL
SELECT prim_guid, 'no_assignment' FROM keyed t
WHERE NOT EXISTS (
    SELECT 1 FROM authorised_assignments a
    WHERE a.master_ou = t.master_ou AND a.employee_code = t.employee_code
      AND tmsht_date BETWEEN valid_from AND coalesce(valid_to, tmsht_date)
)
UNION ALL
SELECT prim_guid, 'out_before_in' FROM stored_days WHERE tmsht_to_date < tmsht_from_date
UNION ALL
SELECT prim_guid, 'copies_differ' FROM stored_days
WHERE rounded_from_date IS DISTINCT FROM tmsht_from_date
   OR clock_in_date IS DISTINCT FROM tmsht_from_date
   OR rounded_to_date IS DISTINCT FROM tmsht_to_date
   OR clock_out_date IS DISTINCT FROM tmsht_to_date
UNION ALL
SELECT prim_guid, 'holiday_regular' FROM stored_days
WHERE tmsht_date IN (SELECT holiday_date FROM holidays) AND regular_hours <> 0
UNION ALL
SELECT prim_guid, 'wrong_status' FROM stored_days
WHERE exception_status IS DISTINCT FROM CASE
    WHEN tmsht_from_date IS NULL AND tmsht_to_date IS NULL AND shift <> 'OFF' THEN 'EXAB'
    WHEN tmsht_to_date IS NULL OR tmsht_to_date = tmsht_from_date THEN 'EXMO'
    WHEN tmsht_from_date IS NULL THEN 'EXMI'
    ELSE 'EXOK' END
