-- needs: stored_days
WITH kept AS (
    SELECT * FROM stored_days
    WHERE timesheet_status = 'AUTH'
      AND master_ou IS NOT NULL AND employee_code IS NOT NULL AND tmsht_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY master_ou, employee_code, tmsht_date
        ORDER BY row_version DESC NULLS LAST, prim_guid
    ) = 1
)
SELECT master_ou, employee_code, date_trunc('month', tmsht_date)::DATE AS month_start,
       count(*) AS booked_days,
       count(*) FILTER (exception_status IS DISTINCT FROM 'EXOK') AS exception_days,
       count(*) FILTER (late_hours > 0) AS late_days,
       coalesce(sum(regular_hours), 0)::BIGINT AS regular_minutes,
       coalesce(sum(ot_hours), 0)::DECIMAL(25, 4) AS ot_minutes,
       coalesce(sum(late_hours), 0)::BIGINT AS late_minutes
FROM kept
GROUP BY master_ou, employee_code, month_start
