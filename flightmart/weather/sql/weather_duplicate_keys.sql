SELECT airport_iata, obs_date, obs_hour, count(*) AS copies, min(line_no) AS first_line_no,
       count(DISTINCT [temperature_2m, precipitation, windspeed_10m, weathercode]) > 1 AS conflicting
FROM (${clean_hours})
GROUP BY airport_iata, obs_date, obs_hour
HAVING count(*) > 1
