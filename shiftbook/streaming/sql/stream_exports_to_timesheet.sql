-- All distinct texts as one batch, which is what a single start of the stream makes of a small table.
WITH texts AS (
    SELECT DISTINCT sha256(file_text) AS file_name1, file_text FROM punch_exports
), punches AS (
    WITH punch_exports AS (SELECT * FROM texts)
    SELECT * EXCLUDE (bad_line) FROM ({load_punch_exports}) WHERE bad_line IS NULL
), punched AS (
    SELECT code, day, count(DISTINCT file_name1) AS files, count(*) AS punch_count
    FROM ({batch_punches}) WHERE batch = 'accepted' GROUP BY code, day
)
SELECT master_ou, code AS employee_code, tmsht_date, tmsht_from_date, tmsht_to_date, shift, regular_hours,
       ot_hours, late_hours, early_hours, exception_status, files, punch_count
FROM ({merged_rows}) JOIN punched ON code = rtrim(employee_code, ' ') AND day = tmsht_date
WHERE batch = 'accepted' AND action <> 'kept' AND master_ou IS NOT NULL
