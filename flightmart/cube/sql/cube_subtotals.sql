SELECT airline_code, weather_category, time_block, grouping(airline_code) = 1 AS all_airlines,
       grouping(weather_category) = 1 AS all_weather, grouping(time_block) = 1 AS all_blocks, ${measures}
FROM (${wide_facts})
GROUP BY CUBE (airline_code, weather_category, time_block)
