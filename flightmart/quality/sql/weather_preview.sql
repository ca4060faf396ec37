SELECT line_no, airport_iata, observation_datetime, obs_date, obs_hour,
       temperature_2m, precipitation, windspeed_10m, weathercode
FROM weather_hourly
ORDER BY line_no
LIMIT 5
