-- The columns of a fact after its id.
airline_code, origin_airport_code, dest_airport_code, flight_date, weather_category_id, arr_delay, dep_delay,
carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, taxi_out, taxi_in, elapsed_time,
crs_elapsed_time, air_time, distance, dep_hour, time_block, cancelled, cancellation_code, cancellation_reason,
diverted, is_delayed, temperature_c, precipitation_mm, windspeed_kmh, source_file
