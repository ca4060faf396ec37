SELECT airport_code, airport_name, city, state, timezone, airport_type, latitude, longitude FROM stored_airports
UNION ALL VALUES ('Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, NULL)
