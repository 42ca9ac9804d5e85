-- needs: checked_rows
SELECT employee_code, attendance_date, attendance_time, io_flag, file_name1, err_id
FROM checked_rows
WHERE origin = 'landing'
