-- needs: buddy_punch_pairs
WITH RECURSIVE partners AS (
    SELECT employee_a AS employee_code, employee_b AS partner FROM buddy_punch_pairs
    UNION ALL SELECT employee_b, employee_a FROM buddy_punch_pairs
), reach AS (
    SELECT employee_code, employee_code AS reached FROM partners
    UNION
    SELECT r.employee_code, partner FROM reach r JOIN partners p ON p.employee_code = reached
), members AS (
    SELECT employee_code, min(reached) AS group_code FROM reach GROUP BY employee_code
)
SELECT employee_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_size,
       (SELECT count(*) FROM partners p WHERE p.employee_code = m.employee_code) AS links
FROM members m
