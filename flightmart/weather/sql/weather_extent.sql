SELECT min(obs_date) AS first_date, max(obs_date) AS last_date, count(DISTINCT airport_iata) AS airports,
       coalesce(list_sort(list_distinct(list(try_cast(trunc(weathercode) AS BIGINT)))), []) AS weather_codes
FROM weather_hourly
