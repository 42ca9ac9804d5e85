-- needs: stored_days
SELECT employee_code, tmsht_date, count(*) AS row_count,
       list_sort(list_distinct(list(master_ou))) AS units,
       sum(coalesce(regular_hours, 0))::BIGINT AS booked_minutes,
       booked_minutes - max(coalesce(regular_hours, 0)) AS excess_minutes
FROM stored_days
WHERE employee_code IS NOT NULL AND tmsht_date IS NOT NULL
GROUP BY employee_code, tmsht_date
HAVING count(*) > 1
