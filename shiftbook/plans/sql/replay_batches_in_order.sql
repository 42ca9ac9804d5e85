-- Each file's run sees the earliest in so far; the last run that finds it late has the last word.
-- needs: merged_rows, batch_punches, stored_days, measured_days
WITH turns AS (
    SELECT file_name1, row_number() OVER (ORDER BY landed_at NULLS LAST, file_name1 NULLS LAST) AS turn
    FROM (SELECT DISTINCT file_name1 FROM punches) LEFT JOIN punch_files USING (file_name1)
), visits AS (
    SELECT code, day, turn, t.file_name1,
           least(
               min(min(punched_at)) OVER (PARTITION BY code, day ORDER BY turn),
               (SELECT min(tmsht_from_date) FROM stored_days
                WHERE employee_code = code AND tmsht_date = day)
           ) AS in_so_far
    FROM batch_punches p JOIN turns t ON t.file_name1 IS NOT DISTINCT FROM p.file_name1
    WHERE batch = 'accepted'
    GROUP BY code, day, turn, t.file_name1
), history AS (
    SELECT master_ou, code, day, count(*) AS runs, last(file_name1 ORDER BY turn) AS last_file,
           last(date_diff('second', shift_start, in_so_far) // 60 ORDER BY turn)
               FILTER (in_so_far > shift_start + to_minutes(tolerance_minutes)) AS last_lateness
    FROM visits JOIN measured_days USING (code, day)
    WHERE batch = 'accepted'
    GROUP BY master_ou, code, day
)
SELECT m.master_ou, code AS employee_code, tmsht_date, tmsht_from_date, tmsht_to_date, shift,
       regular_hours, ot_hours, coalesce(last_lateness, late_hours)::INT AS late_hours,
       early_hours, exception_status, runs, last_file
FROM merged_rows m
JOIN history h ON h.master_ou = m.master_ou AND code = rtrim(employee_code, ' ') AND day = tmsht_date
WHERE batch = 'accepted'
