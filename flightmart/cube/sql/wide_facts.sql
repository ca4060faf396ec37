-- The stored facts with unmatched keys turned into the Unknown member, and all their attributes.
WITH flight_dates AS (SELECT flight_date FROM stored_flights), facts AS (
    SELECT * REPLACE (
        if(airline_code IN (SELECT airline_code FROM stored_airlines), airline_code, 'Unknown') AS airline_code,
        if(origin_airport_code IN (SELECT airport_code FROM stored_airports), origin_airport_code, 'Unknown')
            AS origin_airport_code,
        if(dest_airport_code IN (SELECT airport_code FROM stored_airports), dest_airport_code, 'Unknown')
            AS dest_airport_code,
        if(weather_category_id BETWEEN 0 AND 12, weather_category_id, NULL) AS weather_category_id)
    FROM stored_flights
)
SELECT * REPLACE (coalesce(airline_name, 'Unknown') AS airline_name),
       ${weather_category} AS weather_category, (weather_category_id >= 3)::INT AS is_adverse
FROM facts
LEFT JOIN stored_airlines USING (airline_code)
LEFT JOIN (${date_members}) USING (flight_date)
JOIN (${airports_with_unknown}) AS origins (
    origin_airport_code, origin_name, origin_city, origin_state, origin_timezone, origin_type,
    origin_latitude, origin_longitude) USING (origin_airport_code)
JOIN (${airports_with_unknown}) AS destinations (
    dest_airport_code, dest_name, dest_city, dest_state, dest_timezone, dest_type,
    dest_latitude, dest_longitude) USING (dest_airport_code)
