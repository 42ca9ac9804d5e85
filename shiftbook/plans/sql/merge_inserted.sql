-- needs: merge_timesheet
SELECT * EXCLUDE (action) FROM merge_timesheet WHERE action = 'inserted'
