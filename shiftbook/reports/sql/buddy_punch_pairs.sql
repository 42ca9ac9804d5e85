-- needs: stage_punches
WITH arrivals AS (
    SELECT site_code, attendance_date, employee_code, min(attendance_date_time) AS arrival
    FROM stage_punches JOIN punch_files USING (file_name1)
    WHERE io_flag = 'IN'
    GROUP BY ALL
)
SELECT a.employee_code AS employee_a, b.employee_code AS employee_b,
       count(DISTINCT attendance_date) AS shared_days,
       min(attendance_date) AS first_date, max(attendance_date) AS last_date
FROM arrivals a JOIN arrivals b USING (site_code, attendance_date)
WHERE a.employee_code < b.employee_code
  AND abs(date_diff('microsecond', a.arrival, b.arrival)) <= 5000000
GROUP BY employee_a, employee_b
HAVING shared_days >= 8
