-- A peak is first reached at an arrival or at midnight, so only those instants are counted.
-- needs: unit_stays
WITH dated AS (
    SELECT *, unnest(list_distinct([in_time::DATE, out_time::DATE])) AS presence_date FROM unit_stays
), instants AS (
    SELECT DISTINCT master_ou, presence_date, greatest(in_time, presence_date::TIMESTAMP) AS peak_at
    FROM dated
)
SELECT i.master_ou, i.presence_date, count(*) AS peak_employees, peak_at
FROM instants i
JOIN dated s
  ON s.master_ou IS NOT DISTINCT FROM i.master_ou AND s.presence_date = i.presence_date
 AND in_time <= peak_at AND peak_at < out_time
GROUP BY i.master_ou, i.presence_date, peak_at
QUALIFY row_number() OVER (
    PARTITION BY i.master_ou, i.presence_date ORDER BY peak_employees DESC, peak_at
) = 1
