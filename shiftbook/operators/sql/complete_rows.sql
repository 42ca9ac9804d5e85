-- needs: stored_days
SELECT *, date_diff('second', tmsht_from_date, tmsht_to_date) // 60 AS worked_minutes
FROM stored_days
WHERE tmsht_to_date > tmsht_from_date
