SELECT 'fact_flights' AS table_name, false AS created, count(*) AS row_count, 30 AS column_count FROM stored_flights
UNION ALL SELECT 'dim_airline', false, count(*), 2 FROM stored_airlines
UNION ALL SELECT 'dim_airport', false, count(*), 8 FROM stored_airports
UNION ALL SELECT 'load_log', false, count(*), 4 FROM load_log
UNION ALL VALUES ('dim_date', true, 0, 7), ('dim_weather', true, 0, 6)
