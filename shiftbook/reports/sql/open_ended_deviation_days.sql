-- needs: planned_days, deviation_entries
SELECT master_ou, code AS employee_code, day AS schedule_date, p.shift_code AS current_shift,
       v.shift_code AS open_shift, eff_from_date AS open_since
FROM planned_days p JOIN deviation_entries v USING (master_ou, code)
WHERE day BETWEEN eff_from_date AND coalesce(eff_to_date, day)
QUALIFY current_shift IS DISTINCT FROM open_shift AND row_number() OVER (
    PARTITION BY master_ou, code, day ORDER BY eff_from_date DESC, v.shift_code NULLS LAST
) = 1
