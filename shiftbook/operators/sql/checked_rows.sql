-- The rows of the landing table and of the failure log, each with its fault and its typed values.
WITH raw AS (
    SELECT 'landing' AS origin, employee_code, attendance_date, attendance_time, io_flag,
           file_name1, NULL::DATE AS run_date, NULL::INT AS logged_error
    FROM punches
    UNION ALL
    SELECT 'log', empcode, attendance_date, attendance_time, io_flag, file_name1, run_date, err_id
    FROM failures
), trimmed AS (
    SELECT *, trim(attendance_date, ' ') AS date_text, trim(attendance_time, ' ') AS time_text,
           rtrim(employee_code, ' ') AS code, rtrim(io_flag, ' ') AS flag
    FROM raw
), typed AS (
    SELECT *, try_cast(left(date_text, 10) AS DATE) AS day FROM trimmed
)
SELECT *,
       CASE
           WHEN date_text IS NOT NULL AND NOT (
               regexp_full_match(
                   date_text,
                   '\d{4}-\d\d-\d\d([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,3})?)?)?'
               ) AND coalesce(day >= DATE '1753-01-01', false)
           ) THEN 1
           WHEN NOT regexp_full_match(
               time_text, '(([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,3})?)?)?'
           ) THEN 2
           WHEN length(flag) > 5 THEN 3
           WHEN length(code) > 60 THEN 4
       END AS err_id,
       err_id IS NULL AND code IS NOT NULL AND day IS NOT NULL AS usable,
       day + coalesce(try_cast(nullif(time_text, '') AS TIME), TIME '00:00') AS punched_at
FROM typed
