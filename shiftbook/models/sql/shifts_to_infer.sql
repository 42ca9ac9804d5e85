-- The rows that get a proposed shift, and their stored one.
-- needs: complete_rows
SELECT prim_guid, shift AS stored_shift
FROM complete_rows
WHERE tmsht_date IS NOT NULL AND (tmsht_date >= DATE '2024-01-29' OR shift IS NULL)
