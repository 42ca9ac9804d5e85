-- needs: checked_rows, stored_days
WITH logged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM stored_days t WHERE t.employee_code = code AND tmsht_date = day
    ) AS is_stored
    FROM checked_rows
    WHERE origin = 'log'
)
SELECT run_date, logged_error AS err_id, count(*) AS logged_rows,
       count(DISTINCT [file_name1]) AS files, count(l.err_id) AS malformed_rows,
       count(*) FILTER (usable) AS usable_rows,
       count(DISTINCT (code, day)) FILTER (usable) AS employee_days,
       count(DISTINCT (code, day)) FILTER (usable AND NOT is_stored) AS missing_days
FROM logged l
GROUP BY run_date, logged_error
