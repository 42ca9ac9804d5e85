-- needs: in_out_intervals
WITH paired AS (
    SELECT *, date_diff(
        'second', out_time, lead(in_time) OVER (PARTITION BY employee_code ORDER BY in_time)
    ) AS pause
    FROM in_out_intervals
    WHERE kind = 'paired'
)
SELECT employee_code, in_time::DATE AS attendance_date, count(*) AS intervals,
       sum(duration_seconds)::BIGINT AS net_seconds, max(duration_seconds) AS longest_seconds,
       count(*) FILTER (pause BETWEEN 0 AND 14400) AS breaks,
       coalesce(sum(pause) FILTER (pause BETWEEN 0 AND 14400), 0)::BIGINT AS break_seconds
FROM paired
GROUP BY employee_code, attendance_date
