SELECT master_ou, rtrim(employee_code, ' ') AS code, eff_from_date, eff_to_date,
       rtrim(deviate_shift_to, ' ') AS shift_code
FROM deviations
