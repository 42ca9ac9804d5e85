-- needs: unit_stays
WITH hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', in_time), out_time, INTERVAL 1 HOUR))
              AS hour_start
    FROM unit_stays
), parts AS (
    SELECT *, date_diff(
        'second', greatest(in_time, hour_start), least(out_time, hour_start + INTERVAL 1 HOUR)
    ) AS inside
    FROM hours
)
SELECT master_ou, hour_start, count(DISTINCT employee_code) AS employees,
       sum(inside)::BIGINT AS person_seconds
FROM parts
WHERE inside > 0
GROUP BY master_ou, hour_start
