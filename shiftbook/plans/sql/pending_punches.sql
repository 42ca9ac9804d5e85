SELECT * FROM punches p
WHERE NOT EXISTS (
    SELECT 1 FROM punch_files f WHERE f.file_name1 = p.file_name1 AND consumed_at IS NOT NULL
)
