-- needs: stored_days
SELECT grouping(master_ou, month_start, shift)::INT AS rolled_up, master_ou, month_start, shift,
       count(*) AS day_rows, count(DISTINCT employee_code) AS employees,
       coalesce(sum(regular_hours), 0)::BIGINT AS regular_minutes,
       coalesce(sum(ot_hours), 0)::DECIMAL(25, 4) AS ot_minutes,
       count(*) FILTER (late_hours > 0) / count(*) AS late_share,
       count(*) FILTER (exception_status IS DISTINCT FROM 'EXOK') / count(*) AS exception_share
FROM (SELECT *, date_trunc('month', tmsht_date)::DATE AS month_start FROM stored_days)
GROUP BY CUBE (master_ou, month_start, shift)
HAVING count(*) > 0
