WITH entries AS (
    SELECT 'assignments' AS table_name, t::TEXT AS whole,
           master_ou_code || '|' || assignment_effective_from_date || '|' || employee_code AS key
    FROM assignments t
    UNION ALL
    SELECT 'roster', t::TEXT, master_ou || '|' || schedule_date || '|' || employee_code
    FROM roster t
    UNION ALL
    SELECT 'deviations', t::TEXT, master_ou || '|' || eff_from_date || '|' || employee_code
    FROM deviations t
    UNION ALL
    SELECT 'shifts', t::TEXT, master_ou || '|' || language_code || '|' || shift_code FROM shifts t
    UNION ALL
    SELECT 'holidays', t::TEXT, holiday_date::TEXT FROM holidays t
    UNION ALL
    SELECT 'timesheet', t::TEXT, master_ou || '|' || tmsht_date || '|' || employee_code
    FROM timesheet t
), checked AS (
    SELECT unnest(['assignments', 'roster', 'deviations', 'shifts', 'holidays', 'timesheet'])
           AS table_name
)
SELECT table_name, count(whole) AS row_count,
       count(whole) - count(key) AS null_key_rows,
       count(DISTINCT rtrim(key, ' ')) AS distinct_keys,
       count(DISTINCT rtrim(key, ' ')) FILTER (key_rows > 1) AS repeated_keys,
       count(whole) - count(DISTINCT whole) AS copy_rows
FROM checked
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY table_name, rtrim(key, ' ')) AS key_rows FROM entries
) USING (table_name)
GROUP BY table_name
