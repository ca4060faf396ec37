WITH hours AS (
    SELECT response_id, airport_iata, generate_subscripts(times, 1)::INT AS position,
           try_strptime(unnest(times), '%Y-%m-%dT%H:%M') AS observation_datetime,
           unnest(document ->> '$.hourly.temperature_2m[*]')::DOUBLE AS temperature_2m,
           unnest(document ->> '$.hourly.precipitation[*]')::DOUBLE AS precipitation,
           unnest(document ->> '$.hourly.windspeed_10m[*]')::DOUBLE AS windspeed_10m,
           unnest(document ->> '$.hourly.weathercode[*]')::DOUBLE AS weathercode
    FROM (${judged_responses})
    WHERE failure IS NULL
)
SELECT response_id, position, airport_iata, observation_datetime, observation_datetime::DATE AS obs_date,
       hour(observation_datetime)::INT AS obs_hour, temperature_2m, precipitation, windspeed_10m, weathercode
FROM hours
