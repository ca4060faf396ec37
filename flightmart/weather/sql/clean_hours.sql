SELECT upper(trim(airport_iata, ${white_space})) AS airport_iata, obs_date, obs_hour,
       ${readings_without_nan}, line_no
FROM weather_hourly
