-- needs: attended_days
SELECT code AS employee_code, min(day) AS streak_from, max(day) AS streak_to,
       count(*)::INT AS streak_days
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY code ORDER BY day)::INT AS run FROM attended_days
)
GROUP BY code, run
HAVING count(*) >= 7
