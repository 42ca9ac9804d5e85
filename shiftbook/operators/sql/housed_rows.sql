-- Each stored row with the unit that it belongs to, and the survivor and times of its day there.
-- needs: stored_days, authorised_assignments
WITH authorised AS (
    SELECT t.*, (
        SELECT list_distinct(list(a.master_ou)) FROM authorised_assignments a
        WHERE a.employee_code = t.employee_code AND tmsht_date BETWEEN valid_from AND coalesce(valid_to, tmsht_date)
    ) AS units
    FROM stored_days t
), housed AS (
    SELECT *, CASE WHEN list_contains(units, master_ou) THEN master_ou WHEN len(units) = 1 THEN units[1] END AS home
    FROM authorised
)
SELECT prim_guid, home, employee_code AS code, tmsht_date AS day,
       first(prim_guid) OVER (
           same_day ORDER BY timesheet_status IS DISTINCT FROM 'AUTH', row_version DESC NULLS LAST, prim_guid
       ) AS survivor,
       count(*) OVER same_day AS rivals,
       min(tmsht_from_date) OVER same_day AS first_in, max(tmsht_to_date) OVER same_day AS last_out
FROM housed
WINDOW same_day AS (PARTITION BY home, employee_code, tmsht_date)
