-- needs: complete_rows
WITH judged AS (
    SELECT *, median(worked_minutes) OVER (PARTITION BY employee_code) AS usual_minutes
    FROM complete_rows
    WHERE employee_code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY employee_code) >= 10
)
SELECT prim_guid, employee_code, tmsht_date, worked_minutes, usual_minutes,
       median(abs(worked_minutes - usual_minutes)) OVER (PARTITION BY employee_code)
           AS spread_minutes
FROM judged
QUALIFY abs(worked_minutes - usual_minutes) > greatest(60, 5 * spread_minutes)
