-- needs: checked_rows
SELECT code AS employee_code, day AS attendance_date, punched_at AS attendance_date_time,
       flag AS io_flag, file_name1
FROM checked_rows
WHERE origin = 'landing' AND usable
