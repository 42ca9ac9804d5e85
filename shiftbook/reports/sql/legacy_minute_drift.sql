-- The cut quotient falls short exactly where a span is whole minutes that three does not divide.
-- needs: complete_rows
WITH spans AS (
    SELECT *, date_diff('second', tmsht_from_date, tmsht_to_date) % 180 IN (60, 120) AS loses
    FROM complete_rows
    WHERE tmsht_date IS NOT NULL
)
SELECT master_ou, date_trunc('month', tmsht_date)::DATE AS month_start, count(*) AS row_count,
       sum(worked_minutes)::BIGINT AS exact_minutes,
       sum(worked_minutes - loses::INT)::BIGINT AS legacy_minutes,
       count(*) FILTER (loses) AS differing_rows
FROM spans
GROUP BY master_ou, month_start
