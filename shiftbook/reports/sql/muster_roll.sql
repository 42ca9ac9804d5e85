-- needs: stored_days, roster_entries
WITH lines AS (
    SELECT DISTINCT master_ou, employee_code AS code,
           date_trunc('month', tmsht_date)::DATE AS month_start
    FROM stored_days
    WHERE master_ou IS NOT NULL AND employee_code IS NOT NULL AND tmsht_date IS NOT NULL
), calendar AS (
    SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS day FROM lines
), marked AS (
    SELECT c.master_ou, c.code, month_start, c.day,
           CASE WHEN bool_or(exception_status = 'EXOK') THEN 'P'
                WHEN bool_or(exception_status IN ('EXMI', 'EXMO')) THEN 'M'
                WHEN bool_or(exception_status = 'EXAB') THEN 'A'
                WHEN count(holiday_date) > 0 THEN 'H'
                WHEN bool_or(shift_code = 'OFF') THEN 'O'
                ELSE '-' END AS mark
    FROM calendar c
    LEFT JOIN roster_entries USING (master_ou, code, day)
    LEFT JOIN stored_days t
      ON t.master_ou = c.master_ou AND employee_code = c.code AND tmsht_date = c.day
    LEFT JOIN holidays ON holiday_date = c.day
    GROUP BY c.master_ou, c.code, month_start, c.day
)
SELECT master_ou, code AS employee_code, month_start, string_agg(mark, '' ORDER BY day) AS marks,
       count(*) FILTER (mark = 'P')::INT AS present_days,
       count(*) FILTER (mark = 'M')::INT AS missed_days,
       count(*) FILTER (mark = 'A')::INT AS absent_days
FROM marked
GROUP BY master_ou, code, month_start
