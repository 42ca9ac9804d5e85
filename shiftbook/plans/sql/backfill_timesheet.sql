-- needs: batch_punches, measured_days
WITH punched AS (
    SELECT batch, code, day, min(punched_at) AS earliest, max(punched_at) AS latest,
           date_diff('second', earliest, latest) // 60 AS span
    FROM batch_punches
    WHERE batch = 'accepted'
    GROUP BY batch, code, day
)
SELECT master_ou, day AS tmsht_date, count(*) AS day_rows,
       count(*) FILTER (earliest = latest) AS missed_out_rows,
       count(*) FILTER (shift_code IS NULL) AS no_shift_rows,
       sum(CASE WHEN is_holiday THEN 0 ELSE span END)::BIGINT AS regular_minutes,
       sum(CASE WHEN is_holiday THEN span ELSE greatest(span - shift_minutes, 0) END)
           ::DECIMAL(25, 4) AS ot_minutes,
       sum(CASE WHEN earliest > shift_start + to_minutes(tolerance_minutes)
                THEN date_diff('second', shift_start, earliest) // 60 ELSE 0 END)
           ::BIGINT AS late_minutes,
       sum(CASE WHEN latest > shift_end + to_minutes(tolerance_minutes)
                THEN date_diff('second', latest, shift_end) // 60 ELSE 0 END)
           ::BIGINT AS early_minutes,
       min(earliest) AS first_in, max(latest) AS last_out
FROM punched JOIN measured_days USING (batch, code, day)
GROUP BY master_ou, day
