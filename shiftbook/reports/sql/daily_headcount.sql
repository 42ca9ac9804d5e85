-- needs: unit_members
WITH members AS (
    SELECT master_ou, day AS calendar_date,
           lag(day) OVER person IS DISTINCT FROM day - 1 AS joins,
           lead(day) OVER person IS DISTINCT FROM day + 1 AS leaves
    FROM unit_members
    WINDOW person AS (PARTITION BY master_ou, employee_code ORDER BY day)
    QUALIFY day BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'
), calendar AS (
    SELECT master_ou, DATE '2024-01-01' + unnest(range(121))::INT AS calendar_date
    FROM (SELECT DISTINCT master_ou FROM members)
)
SELECT master_ou, calendar_date, count(joins) AS headcount,
       count(*) FILTER (joins) AS joiners, count(*) FILTER (leaves) AS leavers
FROM calendar LEFT JOIN members USING (master_ou, calendar_date)
GROUP BY master_ou, calendar_date
