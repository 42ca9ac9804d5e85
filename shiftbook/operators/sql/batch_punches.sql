-- The punches of three batches: all usable ones, those of accepted files, and those of the log.
-- needs: checked_rows, landed_files
SELECT CASE origin WHEN 'landing' THEN 'usable' ELSE 'logged' END AS batch,
       code, day, punched_at, file_name1
FROM checked_rows
WHERE usable
UNION ALL
SELECT 'accepted', code, day, punched_at, p.file_name1
FROM checked_rows p
JOIN landed_files f ON f.file_name1 IS NOT DISTINCT FROM p.file_name1
WHERE origin = 'landing' AND usable AND f.err_id IS NULL
