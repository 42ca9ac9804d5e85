-- needs: stored_days
WITH late AS (
    SELECT master_ou, employee_code, date_trunc('month', tmsht_date)::DATE AS month_start,
           max(late_hours) AS lateness
    FROM stored_days
    WHERE late_hours > 0
      AND master_ou IS NOT NULL AND employee_code IS NOT NULL AND tmsht_date IS NOT NULL
    GROUP BY master_ou, employee_code, tmsht_date
)
SELECT master_ou, month_start,
       row_number() OVER (
           PARTITION BY master_ou, month_start
           ORDER BY sum(lateness) DESC, count(*) DESC, employee_code
       )::INT AS late_rank,
       employee_code, count(*) AS late_days, sum(lateness)::BIGINT AS late_minutes,
       max(lateness) AS worst_minutes
FROM late
GROUP BY master_ou, month_start, employee_code
QUALIFY late_rank <= 10
