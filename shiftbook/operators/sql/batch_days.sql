-- The authorised work days of each batch, with their first in and last out.
-- needs: batch_punches, stored_days, authorised_assignments
WITH punched AS (
    SELECT batch, code, day, min(punched_at) AS earliest, max(punched_at) AS latest
    FROM batch_punches
    GROUP BY ALL
), prior AS (
    SELECT employee_code AS code, tmsht_date AS day,
           min(tmsht_from_date) AS stored_in, max(tmsht_to_date) AS stored_out
    FROM stored_days
    GROUP BY ALL
)
SELECT DISTINCT batch, master_ou, code, day,
       least(earliest, stored_in) AS time_in, greatest(latest, stored_out) AS time_out
FROM punched
LEFT JOIN prior USING (code, day)
JOIN authorised_assignments a
  ON a.employee_code = code AND day BETWEEN valid_from AND coalesce(valid_to, day)
