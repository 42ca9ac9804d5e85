-- needs: authorised_assignments
WITH periods AS (
    SELECT *, row_number() OVER (ORDER BY valid_from, master_ou, valid_to NULLS LAST) AS place
    FROM (SELECT DISTINCT * FROM authorised_assignments WHERE master_ou IS NOT NULL)
)
SELECT employee_code, a.master_ou AS a_ou, a.valid_from AS a_from, a.valid_to AS a_to,
       b.master_ou AS b_ou, b.valid_from AS b_from, b.valid_to AS b_to,
       greatest(a_from, b_from) AS overlap_from, least(a_to, b_to) AS overlap_to,
       a_ou <> b_ou AS cross_unit
FROM periods a JOIN periods b USING (employee_code)
WHERE a.place < b.place AND (overlap_to IS NULL OR overlap_from <= overlap_to)
