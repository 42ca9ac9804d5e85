-- The rows that get estimated minutes, and their real ones if they are complete.
-- needs: complete_rows
SELECT prim_guid, worked_minutes AS actual_minutes
FROM complete_rows
WHERE tmsht_date >= DATE '2024-01-29'
UNION ALL
SELECT prim_guid, NULL
FROM timesheet
WHERE tmsht_date IS NOT NULL AND coalesce(tmsht_to_date, tmsht_from_date) = tmsht_from_date
