-- needs: checked_rows
SELECT employee_code, CASE WHEN err_id IS DISTINCT FROM 1 THEN day END AS attendance_date,
       attendance_time, io_flag, file_name1
FROM checked_rows
WHERE origin = 'landing'
