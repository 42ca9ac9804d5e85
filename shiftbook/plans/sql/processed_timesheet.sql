-- The timesheet after one run, without the ids, which are new in every run.
-- needs: merged_rows
SELECT * EXCLUDE (batch, action, prim_guid, guid) FROM merged_rows WHERE batch = 'accepted'
