SELECT employee_code, attendance_date, attendance_time, io_flag, file_name1 FROM punches
