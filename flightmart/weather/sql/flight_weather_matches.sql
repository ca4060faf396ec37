SELECT source_file, f.line_no, w.line_no AS weather_line_no,
       temperature_2m, precipitation, windspeed_10m, weathercode
FROM (${flight_clean}) AS f
LEFT JOIN (${clean_hours}) AS w
    ON airport_iata = origin_airport_code AND obs_date = flight_date AND obs_hour = dep_hour
