-- needs: merge_timesheet
SELECT prim_guid, action = 'matched' AS matched FROM merge_timesheet WHERE action <> 'inserted'
