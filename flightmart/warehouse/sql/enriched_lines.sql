-- Every cleaned line with its weather, and whether both its airports are in the caller's known_airports.
SELECT f.*, weather_category_id,
       try_cast(temperature_2m::VARCHAR AS DECIMAL(4, 1)) AS temperature_c,
       try_cast(precipitation::VARCHAR AS DECIMAL(5, 2)) AS precipitation_mm,
       try_cast(windspeed_10m::VARCHAR AS DECIMAL(5, 2)) AS windspeed_kmh,
       abs(temperature_2m) >= 999.95 OR abs(precipitation) >= 999.995 OR abs(windspeed_10m) >= 999.995 AS overflows,
       (origin_airport_code IN (SELECT airport_code FROM known_airports)
        AND dest_airport_code IN (SELECT airport_code FROM known_airports)) IS TRUE AS kept
FROM (${flight_clean}) AS f
LEFT JOIN (${weather_classify})
    ON airport_iata = origin_airport_code AND obs_date = flight_date AND obs_hour = dep_hour
