-- needs: worked_days
WITH premium AS (
    SELECT *, EXISTS (SELECT 1 FROM holidays WHERE holiday_date = tmsht_date) AS is_holiday
    FROM worked_days
)
SELECT employee_code, date_trunc('month', tmsht_date)::DATE AS month_start,
       count(*) FILTER (is_holiday) AS holiday_days,
       coalesce(sum(day_minutes) FILTER (is_holiday), 0)::BIGINT AS holiday_minutes,
       count(*) FILTER (NOT is_holiday) AS rest_days,
       coalesce(sum(day_minutes) FILTER (NOT is_holiday), 0)::BIGINT AS rest_minutes
FROM premium
WHERE is_holiday OR is_rest_day
GROUP BY employee_code, month_start
