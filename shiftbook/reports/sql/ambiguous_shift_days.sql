-- needs: planned_days, roster_entries, deviation_entries
WITH rivals AS (
    SELECT p.*, 'deviation' AS kind, [v.shift_code] AS rival
    FROM planned_days p JOIN deviation_entries v USING (master_ou, code)
    WHERE day BETWEEN eff_from_date AND eff_to_date
    UNION
    SELECT p.*, 'roster', [r.shift_code]
    FROM planned_days p JOIN roster_entries r USING (master_ou, code, day)
    WHERE shift_source = 'roster'
    UNION
    SELECT p.*, 'definition', [shift_start_time, shift_end_time, shift_tolerance_limit::TEXT]
    FROM planned_days p JOIN shifts s USING (master_ou)
    WHERE rtrim(s.shift_code, ' ') = p.shift_code AND language_code = 1
)
SELECT master_ou, code AS employee_code, day AS schedule_date, kind, count(*) AS candidates,
       shift_code AS chosen_shift
FROM rivals
GROUP BY ALL
HAVING candidates > 1
