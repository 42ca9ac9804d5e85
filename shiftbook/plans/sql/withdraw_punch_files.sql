-- One run over all files beside one without the files of failing clocks.
-- needs: batch_punches, merged_rows
WITH withdrawn AS (
    SELECT DISTINCT file_name1 FROM punches WHERE coalesce(trim(attendance_time, ' '), '') = ''
), remaining AS (
    SELECT p.* FROM punches p ANTI JOIN withdrawn w ON w.file_name1 IS NOT DISTINCT FROM p.file_name1
), rerun AS (
    WITH punches AS (SELECT * FROM remaining) SELECT * FROM ({merged_rows}) WHERE batch = 'accepted'
), reached AS (
    SELECT code, day FROM batch_punches p SEMI JOIN withdrawn w ON w.file_name1 IS NOT DISTINCT FROM p.file_name1
    WHERE batch = 'accepted'
)
SELECT was.master_ou, rtrim(was.employee_code, ' ') AS employee_code, was.tmsht_date,
       CASE WHEN rerun.action IS NULL THEN 'removed' WHEN rerun.action = 'kept' THEN 'restored'
            ELSE 'recalculated' END AS action,
       was.tmsht_from_date AS old_in, was.tmsht_to_date AS old_out, was.regular_hours AS old_regular,
       rerun.tmsht_from_date, rerun.tmsht_to_date, rerun.shift, rerun.regular_hours, rerun.ot_hours,
       rerun.late_hours, rerun.early_hours, rerun.exception_status
FROM merged_rows was
SEMI JOIN reached ON code = rtrim(was.employee_code, ' ') AND day = was.tmsht_date
LEFT JOIN rerun ON rerun.prim_guid = was.prim_guid
WHERE was.batch = 'accepted' AND was.action <> 'kept' AND was.master_ou IS NOT NULL
