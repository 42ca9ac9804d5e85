-- The timesheet with its codes trimmed.
SELECT * REPLACE (
    rtrim(employee_code, ' ') AS employee_code,
    rtrim(shift, ' ') AS shift,
    rtrim(exception_status, ' ') AS exception_status,
    rtrim(timesheet_status, ' ') AS timesheet_status
)
FROM timesheet
