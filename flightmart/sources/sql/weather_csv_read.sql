SELECT line_no,
       if(airport_iata IN ${missing_tokens}, NULL, upper(trim(airport_iata, ${white_space}))) AS airport_iata,
       observation_datetime, obs_date, obs_hour, ${readings_without_nan}
FROM weather_hourly
