WITH first_cube AS (
    SELECT airline_code, origin_airport_code, dest_airport_code, flight_date, weather_category_id, dep_hour, time_block,
           count(*) AS flights
    FROM (${wide_facts})
    GROUP BY 1, 2, 3, 4, 5, 6, 7
), final_facts AS (${incremental_load}),
final_airlines AS (${dim_airline_merge}),
final_airports AS (${dim_airport_merge}),
final_cube AS (
    WITH stored_flights AS (SELECT * FROM final_facts),
    stored_airlines AS (SELECT airline_code, airline_name FROM final_airlines),
    stored_airports AS (SELECT * FROM final_airports)
    SELECT airline_code, origin_airport_code, dest_airport_code, flight_date, weather_category_id, dep_hour, time_block,
           ${measures}
    FROM (${wide_facts})
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT a.*, coalesce(b.flights, 0) AS previous_flights
FROM final_cube AS a
LEFT JOIN first_cube AS b
    ON a.airline_code = b.airline_code AND a.origin_airport_code = b.origin_airport_code
   AND a.dest_airport_code = b.dest_airport_code AND a.flight_date IS NOT DISTINCT FROM b.flight_date
   AND a.weather_category_id IS NOT DISTINCT FROM b.weather_category_id
   AND a.dep_hour IS NOT DISTINCT FROM b.dep_hour AND a.time_block IS NOT DISTINCT FROM b.time_block
