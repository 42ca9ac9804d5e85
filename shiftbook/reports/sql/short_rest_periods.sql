-- needs: planned_days
WITH kept AS (
    SELECT *, shift_end + to_days((shift_minutes < 0)::INT) AS true_end
    FROM planned_days
    WHERE shift_code <> 'OFF' AND shift_minutes <> 0
)
SELECT master_ou, code AS employee_code, b.day AS schedule_date, a.shift_code AS previous_shift,
       b.shift_code, a.true_end AS previous_end, b.shift_start,
       (date_diff('second', a.true_end, b.shift_start) // 60)::INT AS rest_minutes
FROM kept a JOIN kept b USING (master_ou, code)
WHERE b.day = a.day + 1 AND rest_minutes < 660
