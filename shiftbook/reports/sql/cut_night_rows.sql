-- needs: stored_days, authorised_assignments, roster_entries, deviation_entries, defined_shifts
WITH days AS (
    SELECT DISTINCT a.master_ou, code, day
    FROM (SELECT employee_code AS code, unnest([tmsht_date - 1, tmsht_date]) AS day FROM stored_days)
    JOIN authorised_assignments a ON a.employee_code = code AND day BETWEEN valid_from AND coalesce(valid_to, day)
), offers AS (
    SELECT d.*, eff_from_date, shift_code
    FROM days d JOIN deviation_entries USING (master_ou, code)
    WHERE day BETWEEN eff_from_date AND coalesce(eff_to_date, day)
    UNION ALL SELECT d.*, NULL, shift_code FROM days d JOIN roster_entries USING (master_ou, code, day)
), chosen AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY master_ou, code, day ORDER BY eff_from_date DESC NULLS LAST, shift_code NULLS LAST
    ) = 1
), hours AS (
    SELECT code, day,
           max(day + 1 + ends) FILTER (date_diff('second', day + starts, day + ends) <= -60) AS night_end,
           min(day + starts) FILTER (date_diff('second', day + starts, day + ends) >= 60) AS day_start
    FROM chosen JOIN defined_shifts USING (master_ou, shift_code)
    GROUP BY code, day
), claimed AS (
    SELECT t.*, today.night_end IS NOT NULL AS is_night, eve.night_end + INTERVAL 4 HOUR AS margin_end,
           if(today.day_start < margin_end, today.day_start - INTERVAL 1 HOUR, margin_end) AS ins_until,
           if(today.day_start < margin_end, today.day_start + INTERVAL 1 HOUR, margin_end) AS outs_until,
           greatest(
               if(tmsht_from_date::DATE = tmsht_date AND tmsht_from_date < ins_until, tmsht_from_date, NULL),
               if(tmsht_to_date::DATE = tmsht_date AND tmsht_to_date < outs_until, tmsht_to_date, NULL)
           ) AS night_out,
           if(tmsht_from_date > night_out, tmsht_from_date, NULL) AS later_in,
           if(tmsht_to_date > night_out, tmsht_to_date, NULL) AS later_out
    FROM stored_days t
    JOIN hours eve ON eve.code = employee_code AND eve.day = tmsht_date - 1
    LEFT JOIN hours today ON today.code = employee_code AND today.day = tmsht_date
)
SELECT prim_guid, master_ou, employee_code, tmsht_date, tmsht_date - 1 AS night_date, night_out,
       if(is_night, coalesce(later_out, later_in), later_in) AS kept_in, if(is_night, NULL, later_out) AS kept_out
FROM claimed
WHERE night_out IS NOT NULL
