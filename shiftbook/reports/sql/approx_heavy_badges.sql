-- needs: stage_punches
SELECT date_trunc('week', attendance_date)::DATE AS week_start, employee_code,
       sum(count(*)) OVER (PARTITION BY week_start)::BIGINT AS week_punches,
       count(*) AS punch_estimate
FROM stage_punches
GROUP BY week_start, employee_code
QUALIFY punch_estimate * 100 >= week_punches
