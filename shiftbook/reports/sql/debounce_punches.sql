-- needs: stage_punches
WITH marked AS (
    SELECT employee_code, io_flag, attendance_date_time AS swiped,
           swiped <= lag(swiped) OVER (PARTITION BY employee_code, io_flag ORDER BY swiped)
                     + INTERVAL 60 SECOND AS continues
    FROM stage_punches
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY employee_code, io_flag ORDER BY swiped) AS burst
    FROM marked
)
SELECT employee_code, io_flag, min(swiped) AS punch_time, max(swiped) AS last_time,
       count(*) AS swipes
FROM numbered
GROUP BY employee_code, io_flag, burst
