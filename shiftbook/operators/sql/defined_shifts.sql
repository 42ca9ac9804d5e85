-- The one definition of each unit's shift codes.
SELECT master_ou, rtrim(shift_code, ' ') AS shift_code, shift_tolerance_limit,
       '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,3})?)?' AS form,
       CASE WHEN regexp_full_match(trim(shift_start_time, ' '), form)
            THEN try_cast(trim(shift_start_time, ' ') AS TIME) END AS starts,
       CASE WHEN regexp_full_match(trim(shift_end_time, ' '), form)
            THEN try_cast(trim(shift_end_time, ' ') AS TIME) END AS ends,
       coalesce(starts, TIME '00:00') AS start_or_midnight,
       coalesce(ends, TIME '00:00') AS end_or_midnight
FROM shifts
WHERE language_code = 1
QUALIFY row_number() OVER (
    PARTITION BY master_ou, rtrim(shift_code, ' ')
    ORDER BY shift_start_time NULLS LAST, shift_end_time NULLS LAST,
             shift_tolerance_limit NULLS LAST
) = 1
