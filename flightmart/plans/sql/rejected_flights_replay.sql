WITH known_airports AS (SELECT airport_code FROM stored_airports UNION SELECT airport_code FROM (${dim_airport_load})),
judged AS (
    SELECT *, CASE WHEN origin_airport_code IN (SELECT airport_code FROM stored_airports)
                    AND dest_airport_code IN (SELECT airport_code FROM stored_airports) THEN 'loaded'
                   WHEN kept THEN 'replayed' ELSE 'waiting' END AS outcome
    FROM (${enriched_lines})
), placed AS (
    SELECT * REPLACE (
               if(kept, weather_category_id, NULL) AS weather_category_id,
               if(kept, temperature_c, NULL) AS temperature_c,
               if(kept, precipitation_mm, NULL) AS precipitation_mm,
               if(kept, windspeed_kmh, NULL) AS windspeed_kmh),
           if(kept, row_number() OVER (ORDER BY outcome, source_file, line_no), NULL) AS flight_id
    FROM judged
)
SELECT flight_id, ${fact_columns}, line_no, outcome FROM placed
