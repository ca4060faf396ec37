WITH adverse AS (
    SELECT *, obs_date + to_hours(obs_hour) AS hour_start,
           hour_start - to_hours(row_number() OVER (PARTITION BY airport_iata ORDER BY hour_start)) AS spell
    FROM (${weather_classify})
    WHERE weather_category_id >= 3
)
SELECT airport_iata, min(hour_start) AS spell_start, count(DISTINCT hour_start) AS hours,
       count(DISTINCT hour_start) FILTER (weather_category_id >= 11) AS storm_hours, count(line_no) AS flights,
       count(*) FILTER (cancelled = 1) AS cancellations, count(*) FILTER (is_delayed = 1) AS delayed
FROM adverse
LEFT JOIN (${flight_clean})
    ON airport_iata = origin_airport_code AND obs_date = flight_date AND obs_hour = dep_hour
GROUP BY airport_iata, spell
