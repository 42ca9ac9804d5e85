-- needs: checked_rows
SELECT file_name1, count(*) AS row_count, count(err_id) AS malformed_rows, min(err_id) AS err_id
FROM checked_rows
WHERE origin = 'landing'
GROUP BY file_name1
