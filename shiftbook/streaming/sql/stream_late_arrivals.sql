-- needs: stage_punches, stored_days
SELECT employee_code, attendance_date_time, file_name1, landed_at,
       date_diff('second', attendance_date_time, landed_at) // 60 AS delay_minutes,
       EXISTS (
           SELECT 1 FROM stored_days t
           WHERE t.employee_code = p.employee_code AND tmsht_date = attendance_date
             AND timesheet_status = 'AUTH'
       ) AS day_approved
FROM stage_punches p JOIN punch_files USING (file_name1)
WHERE landed_at > attendance_date_time + INTERVAL 24 HOUR
