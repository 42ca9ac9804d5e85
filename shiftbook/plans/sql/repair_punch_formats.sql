-- needs: checked_rows
WITH reread AS (
    SELECT *,
           CASE WHEN err_id = 2 THEN day
                WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4}')
                    THEN try_strptime(date_text, '%d/%m/%Y')::DATE
                WHEN regexp_full_match(date_text, '\d{8}')
                    THEN try_strptime(date_text, '%Y%m%d')::DATE
           END AS repaired_day,
           CASE WHEN coalesce(time_text, '') = '' THEN TIME '00:00'
                WHEN regexp_full_match(time_text, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,3})?)?')
                    THEN try_cast(time_text AS TIME)
                WHEN regexp_full_match(time_text, '(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M')
                    THEN try_strptime(time_text, '%I:%M:%S %p')::TIME
           END AS repaired_clock
    FROM checked_rows
    WHERE origin = 'landing' AND err_id IN (1, 2)
)
SELECT employee_code, attendance_date, attendance_time, io_flag, file_name1,
       CASE WHEN year(repaired_day) >= 1753 THEN repaired_day + repaired_clock END AS repaired_time
FROM reread
