WITH contents AS (
    SELECT file_name1, count(*) AS row_count,
           list_sort(list([employee_code, attendance_date, attendance_time, io_flag])) AS content
    FROM punches
    WHERE file_name1 IS NOT NULL
    GROUP BY file_name1
)
SELECT file_name1, min(file_name1) OVER (PARTITION BY content) AS original_file, row_count
FROM contents
QUALIFY file_name1 <> original_file
