SELECT year, origin_state, weather_category, grouping(year) = 1 AS all_year,
       grouping(origin_state) = 1 AS all_origin_state, grouping(weather_category) = 1 AS all_weather_category,
       count(*) AS flights, sum(dep_delay) AS dep_delay, sum(arr_delay) AS arr_delay,
       sum(weather_delay) AS weather_delay
FROM (${wide_facts})
WHERE is_weekend = 1 AND dest_type IN ('large_airport', 'medium_airport')
GROUP BY ROLLUP (year, weather_category, origin_state)
