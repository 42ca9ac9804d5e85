-- The measures of each batch's work days and, as batch 'stored', of the stored rows' own times.
-- Batch 'housed' has the stored days as they are once rebooked.
-- needs: batch_days, stored_days, housed_rows, day_shifts
WITH timed AS (
    SELECT *, NULL AS prim_guid FROM batch_days
    UNION ALL
    SELECT 'stored', master_ou, employee_code, tmsht_date, tmsht_from_date, tmsht_to_date, prim_guid
    FROM stored_days
    UNION ALL
    SELECT DISTINCT 'housed', home, code, day, first_in, last_out, NULL FROM housed_rows
), shifted AS (
    SELECT *, date_diff('second', time_in, time_out) // 60 AS worked,
           EXISTS (SELECT 1 FROM holidays WHERE holiday_date = day) AS is_holiday
    FROM timed LEFT JOIN day_shifts USING (master_ou, code, day)
)
SELECT *,
       (CASE WHEN is_holiday THEN 0 ELSE worked END)::INT AS regular_hours,
       (CASE WHEN is_holiday THEN worked
             WHEN worked > shift_minutes THEN worked - shift_minutes
        END)::DECIMAL(15, 4) AS ot_hours,
       (CASE WHEN time_in > shift_start + to_minutes(tolerance_minutes)
             THEN date_diff('second', shift_start, time_in) // 60 END)::INT AS late_hours,
       (CASE WHEN time_out > shift_end + to_minutes(tolerance_minutes)
             THEN date_diff('second', time_out, shift_end) // 60 END)::INT AS early_hours,
       CASE WHEN time_in = time_out THEN 'EXMO' ELSE 'EXOK' END AS exception_status
FROM shifted
