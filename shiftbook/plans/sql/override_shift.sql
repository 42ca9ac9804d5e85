-- needs: roster_shift, deviation_entries
SELECT r.master_ou, employee_code, attendance_date,
       CASE WHEN eff_from_date IS NULL THEN r.shift_code ELSE v.shift_code END AS shift_code,
       eff_from_date AS deviation_from
FROM roster_shift r
LEFT JOIN deviation_entries v
  ON v.master_ou = r.master_ou AND code = employee_code
 AND attendance_date BETWEEN eff_from_date AND eff_to_date
QUALIFY row_number() OVER (
    PARTITION BY r.master_ou, employee_code, attendance_date
    ORDER BY eff_from_date DESC, v.shift_code NULLS LAST
) = 1
