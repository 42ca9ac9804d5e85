-- The timesheet after the upsert of each batch, with the ids of a preview.
-- needs: measured_days
SELECT b.batch, CASE WHEN m.day IS NULL THEN 'kept' ELSE 'matched' END AS action,
       t.* REPLACE (
           coalesce(m.time_in, t.tmsht_from_date) AS tmsht_from_date,
           coalesce(m.time_in, t.rounded_from_date) AS rounded_from_date,
           coalesce(m.time_in, t.clock_in_date) AS clock_in_date,
           coalesce(m.time_out, t.tmsht_to_date) AS tmsht_to_date,
           coalesce(m.time_out, t.rounded_to_date) AS rounded_to_date,
           coalesce(m.time_out, t.clock_out_date) AS clock_out_date,
           coalesce(m.regular_hours, t.regular_hours) AS regular_hours,
           coalesce(m.ot_hours, t.ot_hours) AS ot_hours,
           coalesce(m.late_hours, t.late_hours) AS late_hours,
           coalesce(m.early_hours, t.early_hours) AS early_hours,
           coalesce(m.shift_code, t.shift) AS shift,
           coalesce(m.exception_status, t.exception_status) AS exception_status
       )
FROM timesheet t
JOIN (SELECT prim_guid, unnest(['usable', 'accepted', 'logged']) AS batch FROM timesheet) b
  ON b.prim_guid = t.prim_guid
LEFT JOIN measured_days m
  ON m.batch = b.batch AND m.master_ou = t.master_ou
 AND m.code = rtrim(t.employee_code, ' ') AND m.day = t.tmsht_date
UNION ALL BY NAME
SELECT batch, 'inserted' AS action,
       regexp_replace(
           upper(md5(concat('PREVIEW|', master_ou, '|', day, '|', code))),
           '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5'
       ) AS prim_guid,
       'PREVIEW' AS guid, 0 AS row_version, 1 AS assignment_no, 'AUTH' AS timesheet_status,
       'BE' AS createdby, DATE '2024-05-03' AS createddate,
       code AS employee_code, day AS tmsht_date, master_ou,
       master_ou AS empng_ou, master_ou AS empin_ou, master_ou AS tmprc_ou, master_ou AS tmsch_ou,
       time_in AS tmsht_from_date, time_in AS rounded_from_date, time_in AS clock_in_date,
       time_out AS tmsht_to_date, time_out AS rounded_to_date, time_out AS clock_out_date,
       regular_hours, ot_hours, late_hours, early_hours, shift_code AS shift, exception_status
FROM measured_days m
WHERE batch NOT IN ('stored', 'housed') AND NOT EXISTS (
    SELECT 1 FROM stored_days t
    WHERE t.master_ou = m.master_ou AND t.employee_code = m.code AND t.tmsht_date = m.day
)
