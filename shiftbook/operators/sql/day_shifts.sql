-- The resolved shift of every day that is rostered, punched or stored.
-- needs: roster_entries, deviation_entries, batch_days, stored_days, housed_rows, defined_shifts
WITH known AS (
    SELECT master_ou, code, day FROM roster_entries
    UNION SELECT master_ou, code, day FROM batch_days
    UNION SELECT master_ou, employee_code, tmsht_date FROM stored_days
    UNION SELECT home, code, day FROM housed_rows
), offers AS (
    SELECT k.*, 1 AS priority, 'deviation' AS shift_source, eff_from_date, shift_code
    FROM known k JOIN deviation_entries USING (master_ou, code)
    WHERE day BETWEEN eff_from_date AND eff_to_date
    UNION ALL SELECT master_ou, code, day, 2, 'roster', NULL, shift_code FROM roster_entries
    UNION ALL SELECT *, 3, 'none', NULL, NULL FROM known
), chosen AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY master_ou, code, day
        ORDER BY priority, eff_from_date DESC, shift_code NULLS LAST
    ) = 1
)
SELECT master_ou, code, day, shift_code, shift_source,
       day + start_or_midnight AS shift_start,
       day + end_or_midnight AS shift_end,
       (date_diff('second', day + starts, day + ends) // 60)::INT AS shift_minutes,
       shift_tolerance_limit AS tolerance_minutes
FROM chosen LEFT JOIN defined_shifts USING (master_ou, shift_code)
