-- The units and dates that get a forecast, and their real turnout.
-- needs: roster_entries, attended_days
WITH calendar AS (
    SELECT master_ou, DATE '2024-04-17' + unnest(range(14))::INT AS day
    FROM (SELECT DISTINCT master_ou FROM roster WHERE master_ou IS NOT NULL)
)
SELECT master_ou, day AS forecast_date, count(DISTINCT code) AS actual
FROM calendar
LEFT JOIN (SELECT * FROM roster_entries JOIN attended_days USING (code, day)) USING (master_ou, day)
GROUP BY master_ou, day
