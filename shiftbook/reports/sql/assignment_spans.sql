-- A row starts a span unless an earlier one reaches it; every row belongs to the latest such start.
-- needs: authorised_assignments
WITH starts AS (
    SELECT DISTINCT master_ou, employee_code, valid_from AS span_from
    FROM authorised_assignments a
    WHERE NOT EXISTS (
        SELECT 1 FROM authorised_assignments e
        WHERE e.master_ou = a.master_ou AND e.employee_code = a.employee_code
          AND e.valid_from < a.valid_from AND coalesce(e.valid_to + 1 >= a.valid_from, true)
    )
)
SELECT a.master_ou, a.employee_code, span_from,
       CASE WHEN NOT bool_or(valid_to IS NULL) THEN max(valid_to) END AS span_to,
       count(*) AS source_rows
FROM authorised_assignments a
ASOF JOIN starts s
  ON s.master_ou = a.master_ou AND s.employee_code = a.employee_code AND valid_from >= span_from
GROUP BY a.master_ou, a.employee_code, span_from
