WITH flight_records AS (${pending_records}), flight_dates AS (
    SELECT flight_date FROM stored_flights UNION SELECT flight_date FROM (${flight_clean})
)
SELECT *, NOT EXISTS (SELECT 1 FROM stored_flights AS f WHERE f.flight_date = d.flight_date) AS is_new
FROM (${date_members}) AS d
