-- needs: stored_days
SELECT prim_guid, master_ou, exception_status,
       count(*) OVER stratum AS stratum_rows,
       row_number() OVER (stratum ORDER BY sha256('2024-05-03:' || prim_guid)) AS draw_no,
       stratum_rows / ceil(stratum_rows / 50) AS weight
FROM stored_days
WINDOW stratum AS (PARTITION BY master_ou, exception_status)
QUALIFY draw_no <= ceil(stratum_rows / 50)
