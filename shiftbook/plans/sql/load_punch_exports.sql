WITH lines AS (
    SELECT file_name1,
           unnest(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')) AS line
    FROM punch_exports
), fields AS (
    SELECT file_name1, line,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){4}') THEN [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] END AS field
    FROM lines
    WHERE line NOT IN ('', 'employee_code,attendance_date,attendance_time,io_flag')
)
SELECT field[1] AS employee_code, field[2] AS attendance_date, field[3] AS attendance_time,
       field[4] AS io_flag, file_name1, CASE WHEN field IS NULL THEN line END AS bad_line
FROM fields
