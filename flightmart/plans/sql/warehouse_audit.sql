WITH stored_flights AS (${initial_load}),
     stored_airlines AS (${dim_airline_load}),
     stored_airports AS (${dim_airport_load}),
     flight_dates AS (SELECT flight_date FROM (${flight_clean}))
SELECT *, bool_and(passed) OVER () AS all_passed
FROM (SELECT * FROM (${dimension_rules}) UNION ALL SELECT * FROM (${audit_fact_rules}))
