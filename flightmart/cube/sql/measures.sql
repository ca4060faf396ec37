sum(arr_delay) AS arr_delay, sum(dep_delay) AS dep_delay, sum(carrier_delay) AS carrier_delay,
sum(weather_delay) AS weather_delay, sum(nas_delay) AS nas_delay, sum(security_delay) AS security_delay,
sum(late_aircraft_delay) AS late_aircraft_delay, sum(taxi_out) AS taxi_out, sum(taxi_in) AS taxi_in,
sum(elapsed_time) AS elapsed_time, sum(crs_elapsed_time) AS crs_elapsed_time, sum(air_time) AS air_time,
sum(distance) AS distance, sum(temperature_c)::DOUBLE AS temperature_c,
sum(precipitation_mm)::DOUBLE AS precipitation_mm, sum(windspeed_kmh)::DOUBLE AS windspeed_kmh, count(*) AS flights
