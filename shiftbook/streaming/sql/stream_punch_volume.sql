-- needs: assigned_punches
SELECT master_ou, window_start, count(*) AS swipes,
       count(*) FILTER (io_flag = 'IN') AS in_swipes,
       count(*) FILTER (io_flag = 'OUT') AS out_swipes
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, attendance_date_time)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM assigned_punches
)
GROUP BY master_ou, window_start
