-- needs: complete_rows
SELECT employee_code, tmsht_date,
       date_diff('second', min(tmsht_from_date), max(tmsht_to_date)) // 60 AS day_minutes,
       bool_or(shift = 'OFF') AS is_rest_day
FROM complete_rows
WHERE employee_code IS NOT NULL AND tmsht_date IS NOT NULL
GROUP BY employee_code, tmsht_date
