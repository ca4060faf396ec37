WITH flight_dates AS (SELECT flight_date FROM stored_flights)
SELECT * FROM (${dimension_rules})
