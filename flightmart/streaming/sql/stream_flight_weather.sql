SELECT * FROM (${flight_weather_matches})
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY weather_line_no) = 1
