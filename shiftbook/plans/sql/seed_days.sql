-- needs: authorised_work_days
SELECT master_ou, employee_code, attendance_date, 'PREVIEW' AS guid,
       regexp_replace(
           upper(md5(concat('PREVIEW|', master_ou, '|', attendance_date, '|', employee_code))),
           '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5'
       ) AS prim_guid
FROM authorised_work_days
