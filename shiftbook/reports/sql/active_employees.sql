-- The exact numbers that the sketches estimate.
-- needs: stage_punches
SELECT grain, period_start, count(*) AS punch_count, count(DISTINCT employee_code) AS employees
FROM (
    SELECT employee_code, unnest(['day', 'week', 'month', 'all']) AS grain,
           unnest([attendance_date, date_trunc('week', attendance_date)::DATE,
                   date_trunc('month', attendance_date)::DATE, NULL]) AS period_start
    FROM stage_punches
)
GROUP BY grain, period_start
