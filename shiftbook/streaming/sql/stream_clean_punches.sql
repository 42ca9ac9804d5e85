-- needs: stage_punches
SELECT DISTINCT employee_code, attendance_date_time, io_flag, attendance_date FROM stage_punches
