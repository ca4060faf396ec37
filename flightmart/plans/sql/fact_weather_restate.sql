WITH merged AS (${weather_refresh_merge}),
hours AS (
    WITH weather_hourly AS (SELECT *, 1 AS line_no FROM merged)
    SELECT airport_iata, obs_date, obs_hour, weather_category_id AS category,
           try_cast(temperature_2m::VARCHAR AS DECIMAL(4, 1)) AS temperature,
           try_cast(precipitation::VARCHAR AS DECIMAL(5, 2)) AS rain,
           try_cast(windspeed_10m::VARCHAR AS DECIMAL(5, 2)) AS wind
    FROM (${weather_classify})
), restated AS (
    SELECT f.* REPLACE (
               if(airport_iata IS NULL, f.weather_category_id, category) AS weather_category_id,
               if(airport_iata IS NULL, f.temperature_c, temperature) AS temperature_c,
               if(airport_iata IS NULL, f.precipitation_mm, rain) AS precipitation_mm,
               if(airport_iata IS NULL, f.windspeed_kmh, wind) AS windspeed_kmh),
           CASE WHEN airport_iata IS NULL THEN 'unmatched'
                WHEN category IS DISTINCT FROM f.weather_category_id OR temperature IS DISTINCT FROM f.temperature_c
                  OR rain IS DISTINCT FROM f.precipitation_mm OR wind IS DISTINCT FROM f.windspeed_kmh THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM stored_flights AS f
    LEFT JOIN hours ON airport_iata = origin_airport_code AND obs_date = flight_date AND obs_hour = dep_hour
)
SELECT flight_id, ${fact_columns}, change FROM restated
