-- needs: stage_punches, authorised_work_days
WITH dropped AS (
    SELECT employee_code, attendance_date, count(*) AS punch_count,
           min(attendance_date_time) AS first_punch, max(attendance_date_time) AS last_punch
    FROM stage_punches ANTI JOIN authorised_work_days USING (employee_code, attendance_date)
    GROUP BY ALL
), periods AS (
    SELECT rtrim(employee_code, ' ') AS code, rtrim(assignment_auth_status, ' ') AS status,
           assignment_effective_from_date AS since, assignment_effective_to_date AS till
    FROM assignments
)
SELECT employee_code, attendance_date,
       CASE WHEN count(code) = 0 THEN 'unknown_employee'
            WHEN bool_or(attendance_date BETWEEN since AND coalesce(till, attendance_date))
                THEN 'not_authorised'
            ELSE 'not_in_force' END AS reason,
       punch_count, first_punch, last_punch,
       max(till) FILTER (status = 'A' AND till < attendance_date) AS last_authorised_end
FROM dropped LEFT JOIN periods ON code = employee_code
GROUP BY employee_code, attendance_date, punch_count, first_punch, last_punch
