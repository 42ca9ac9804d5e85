-- needs: stage_punches, stored_days
SELECT employee_code AS code, attendance_date AS day FROM stage_punches
UNION
SELECT employee_code, tmsht_date FROM stored_days
WHERE employee_code IS NOT NULL AND tmsht_date IS NOT NULL
  AND (tmsht_from_date IS NOT NULL OR tmsht_to_date IS NOT NULL)
