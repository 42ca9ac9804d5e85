-- needs: worked_days
SELECT employee_code, d.tmsht_date, d.day_minutes,
       sum(w.day_minutes)::BIGINT AS week_minutes, count(*) AS week_days
FROM worked_days d JOIN worked_days w USING (employee_code)
WHERE w.tmsht_date BETWEEN d.tmsht_date - 6 AND d.tmsht_date
GROUP BY employee_code, d.tmsht_date, d.day_minutes
HAVING week_minutes > 2880
