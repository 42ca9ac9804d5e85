-- needs: stage_punches
SELECT employee_code,
       last(io_flag ORDER BY attendance_date_time, io_flag DESC) = 'IN' AS clocked_in,
       max(attendance_date_time) FILTER (io_flag = 'IN') AS last_in,
       max(attendance_date_time) FILTER (io_flag = 'OUT') AS last_out,
       first(file_name1 ORDER BY attendance_date_time DESC, file_name1 NULLS LAST) AS last_file
FROM stage_punches
WHERE io_flag IN ('IN', 'OUT') AND attendance_date <= DATE '2024-05-03'
GROUP BY employee_code
