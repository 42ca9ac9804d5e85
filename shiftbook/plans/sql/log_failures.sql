-- needs: landed_files
SELECT employee_code AS empcode, attendance_date, attendance_time, io_flag, p.file_name1,
       DATE '2024-05-03' AS run_date, 'F' AS status, err_id,
       ['date is not valid', 'time is not valid', 'flag is longer than 5 characters',
        'employee code is longer than 60 characters'][err_id] AS err_desc
FROM punches p
JOIN landed_files f ON f.file_name1 IS NOT DISTINCT FROM p.file_name1
WHERE err_id IS NOT NULL
