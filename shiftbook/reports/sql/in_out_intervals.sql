-- needs: stage_punches
WITH swipes AS (
    SELECT DISTINCT employee_code, attendance_date_time AS swiped, io_flag
    FROM stage_punches
    WHERE io_flag IN ('IN', 'OUT')
), ins AS (
    SELECT employee_code, swiped AS in_time,
           CASE WHEN lead(io_flag) OVER person = 'OUT'
                 AND lead(swiped) OVER person <= swiped + INTERVAL 16 HOUR
                THEN lead(swiped) OVER person END AS out_time
    FROM swipes
    WINDOW person AS (PARTITION BY employee_code ORDER BY swiped, io_flag DESC)
    QUALIFY io_flag = 'IN'
)
SELECT *, CASE WHEN out_time IS NULL THEN 'no_out' ELSE 'paired' END AS kind,
       date_diff('second', in_time, out_time) AS duration_seconds
FROM ins
UNION ALL
SELECT employee_code, NULL, swiped, 'no_in', NULL
FROM swipes s ANTI JOIN ins ON ins.employee_code = s.employee_code AND out_time = swiped
WHERE io_flag = 'OUT'
