-- needs: merged_rows
SELECT o.prim_guid, o.master_ou, rtrim(o.employee_code, ' ') AS employee_code, o.tmsht_date,
       o.tmsht_from_date AS old_in, n.tmsht_from_date AS new_in,
       o.tmsht_to_date AS old_out, n.tmsht_to_date AS new_out,
       o.regular_hours AS old_regular, n.regular_hours AS new_regular,
       o.ot_hours AS old_ot, n.ot_hours AS new_ot,
       o.late_hours AS old_late, n.late_hours AS new_late,
       o.exception_status AS old_status, n.exception_status AS new_status,
       o IS DISTINCT FROM n AS changed
FROM timesheet o
JOIN (
    SELECT * EXCLUDE (batch, action) FROM merged_rows WHERE batch = 'accepted' AND action = 'matched'
) n ON n.prim_guid = o.prim_guid
