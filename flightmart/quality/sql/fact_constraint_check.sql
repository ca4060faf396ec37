WITH orphans AS (SELECT * FROM (${orphan_facts}) WHERE key_value IS NOT NULL), counts AS (
    SELECT count(*) FILTER (copies > 1) AS key_unique,
           count(*) - count(flight_id) AS key_not_null,
           count(*) - count(source_file) AS source_file_not_null,
           count(*) FILTER (length(rtrim(airline_code, ' ')) > 2) AS airline_code_length,
           count(*) FILTER (length(rtrim(origin_airport_code, ' ')) > 3) AS origin_airport_code_length,
           count(*) FILTER (length(rtrim(dest_airport_code, ' ')) > 3) AS dest_airport_code_length,
           count(*) FILTER (length(rtrim(time_block, ' ')) > 20) AS time_block_length,
           count(*) FILTER (length(rtrim(cancellation_code, ' ')) > 1) AS cancellation_code_length,
           count(*) FILTER (length(rtrim(cancellation_reason, ' ')) > 25) AS cancellation_reason_length,
           count(*) FILTER (length(rtrim(source_file, ' ')) > 100) AS source_file_length,
           count(*) FILTER (abs(temperature_c) >= 1000) AS temperature_c_precision,
           count(*) FILTER (abs(precipitation_mm) >= 1000) AS precipitation_mm_precision,
           count(*) FILTER (abs(windspeed_kmh) >= 1000) AS windspeed_kmh_precision,
           (SELECT count(*) FROM orphans WHERE role = 'airline') AS airline_code_foreign_key,
           (SELECT count(*) FROM orphans WHERE role = 'origin') AS origin_airport_code_foreign_key,
           (SELECT count(*) FROM orphans WHERE role = 'dest') AS dest_airport_code_foreign_key,
           (SELECT count(*) FROM orphans WHERE role = 'weather') AS weather_category_id_foreign_key
    FROM (SELECT *, count(flight_id) OVER (PARTITION BY flight_id) AS copies FROM stored_flights)
)
SELECT 'fact_flights' AS table_name, *, sum(violations) OVER () = 0 AS write_allowed
FROM (UNPIVOT counts ON * INTO NAME constraint_name VALUE violations)
