-- needs: attendance_record
WITH counted AS (
    SELECT *, count(*) FILTER (NOT absent) OVER person AS days_attended,
           lead(day) OVER person AS next_due
    FROM attendance_record
    WINDOW person AS (PARTITION BY master_ou, code ORDER BY day)
)
SELECT master_ou, code AS employee_code, min(day) AS spell_from, max(day) AS spell_to,
       count(*) AS absent_days,
       row_number() OVER (PARTITION BY master_ou, code ORDER BY days_attended)::INT AS spell_no,
       last(next_due ORDER BY day) AS returned_on
FROM counted
WHERE absent
GROUP BY master_ou, code, days_attended
