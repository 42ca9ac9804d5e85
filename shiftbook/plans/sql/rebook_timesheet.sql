-- needs: housed_rows, measured_days
WITH judged AS (
    SELECT *, CASE
        WHEN home IS NULL THEN 'unplaced'
        WHEN survivor <> prim_guid THEN 'absorbed'
        WHEN rivals > 1 OR master_ou IS DISTINCT FROM home THEN 'rewritten'
    END AS action
    FROM timesheet JOIN housed_rows USING (prim_guid)
)
SELECT prim_guid, action, if(action = 'absorbed', survivor, NULL) AS absorbed_into, master_ou,
       tmsht_from_date, tmsht_to_date, shift, regular_hours, ot_hours, late_hours, early_hours, exception_status
FROM judged
WHERE action <> 'rewritten'
UNION ALL
SELECT prim_guid, action, NULL, home, first_in, last_out,
       shift, regular_hours, ot_hours, late_hours, early_hours, exception_status
FROM judged
WHERE action = 'rewritten' AND (first_in IS NULL OR last_out IS NULL)
UNION ALL
SELECT j.prim_guid, action, NULL, home, first_in, last_out,
       m.shift_code, m.regular_hours, m.ot_hours, m.late_hours, m.early_hours, m.exception_status
FROM judged j JOIN measured_days m ON batch = 'housed' AND m.master_ou = home AND m.code = j.code AND m.day = j.day
WHERE action = 'rewritten' AND first_in IS NOT NULL AND last_out IS NOT NULL
