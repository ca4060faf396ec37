SELECT airport_iata, obs_date, obs_hour, temperature_2m, precipitation, windspeed_10m, weathercode, response_id
FROM (SELECT * REPLACE (upper(trim(airport_iata, ${white_space})) AS airport_iata) FROM (${weather_flatten}))
QUALIFY row_number() OVER (PARTITION BY airport_iata, obs_date, obs_hour ORDER BY response_id DESC, position) = 1
