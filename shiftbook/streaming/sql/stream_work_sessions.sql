-- needs: stage_punches
WITH marked AS (
    SELECT employee_code, attendance_date_time AS swiped,
           swiped <= lag(swiped) OVER (PARTITION BY employee_code ORDER BY swiped)
                     + INTERVAL 10 HOUR AS continues
    FROM stage_punches
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY employee_code ORDER BY swiped) AS session_no
    FROM marked
)
SELECT employee_code, min(swiped) AS session_start, max(swiped) AS session_end,
       count(*) AS punch_count, session_start::DATE <> session_end::DATE AS crosses_midnight
FROM numbered
GROUP BY employee_code, session_no
