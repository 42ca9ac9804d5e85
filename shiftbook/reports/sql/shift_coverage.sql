-- needs: attendance_record
SELECT master_ou, day AS schedule_date, shift_code, count(*) AS due,
       count(*) FILTER (NOT r.absent) AS attended, count(*) FILTER (r.absent) AS absent,
       attended / due AS coverage
FROM attendance_record r
GROUP BY master_ou, day, shift_code
