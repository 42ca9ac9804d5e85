-- Who belongs to which unit on each day of the reporting period and on the day before and after.
-- needs: authorised_assignments
SELECT DISTINCT master_ou, employee_code, day
FROM authorised_assignments
JOIN (SELECT DATE '2023-12-31' + unnest(range(123))::INT AS day)
  ON day BETWEEN valid_from AND coalesce(valid_to, day)
WHERE master_ou IS NOT NULL
