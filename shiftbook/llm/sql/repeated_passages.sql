-- One row per byte, in hexadecimal, with the up to 100 bytes that start there.
WITH listed AS (
    SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents
), placed AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM listed
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING
    ) AS ahead
    FROM placed
), judged AS (
    SELECT doc_id, place, byte,
           strlen(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
    FROM judged
), marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
