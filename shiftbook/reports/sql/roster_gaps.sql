-- needs: unit_members, roster_entries
WITH uncovered AS (
    SELECT *, day - row_number() OVER (PARTITION BY master_ou, employee_code ORDER BY day)::INT AS run
    FROM unit_members m
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-04-30' AND NOT EXISTS (
        SELECT 1 FROM roster_entries r
        WHERE r.master_ou = m.master_ou AND code = employee_code AND r.day = m.day
          AND shift_code IS NOT NULL
    )
)
SELECT master_ou, employee_code, min(day) AS gap_from, max(day) AS gap_to, count(*)::INT AS gap_days
FROM uncovered
GROUP BY master_ou, employee_code, run
