SELECT flight_id, 'airline' AS role, airline_code AS key_value
FROM stored_flights ANTI JOIN stored_airlines USING (airline_code)
UNION ALL
SELECT flight_id, 'origin', origin_airport_code
FROM stored_flights ANTI JOIN stored_airports ON airport_code = origin_airport_code
UNION ALL
SELECT flight_id, 'dest', dest_airport_code
FROM stored_flights ANTI JOIN stored_airports ON airport_code = dest_airport_code
UNION ALL
SELECT flight_id, 'date', NULL FROM stored_flights WHERE flight_date IS NULL
UNION ALL
SELECT flight_id, 'weather', weather_category_id::VARCHAR
FROM stored_flights WHERE (weather_category_id BETWEEN 0 AND 12) IS NOT TRUE
