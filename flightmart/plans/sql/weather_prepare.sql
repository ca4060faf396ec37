SELECT airport_iata, observation_datetime, obs_date, obs_hour,
       temperature_2m, precipitation, windspeed_10m, weathercode
FROM (${weather_flatten}) JOIN (${weather_request_plan}) USING (airport_iata)
WHERE obs_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY airport_iata, observation_datetime ORDER BY response_id DESC, position) = 1
