SELECT master_ou_code AS master_ou, rtrim(employee_code, ' ') AS employee_code,
       assignment_effective_from_date AS valid_from, assignment_effective_to_date AS valid_to
FROM assignments
WHERE rtrim(assignment_auth_status, ' ') = 'A' AND employee_code IS NOT NULL
  AND valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)
