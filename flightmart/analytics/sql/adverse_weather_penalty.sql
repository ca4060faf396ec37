WITH compared AS (
    SELECT *, weather_category_id BETWEEN 0 AND 2 AS is_fair,
           avg(dep_delay) FILTER (is_fair) OVER (PARTITION BY origin_airport_code, time_block) AS baseline,
           count(*) FILTER (is_fair) OVER (PARTITION BY origin_airport_code) AS fair_flights
    FROM stored_flights
    WHERE origin_airport_code IS NOT NULL AND time_block IS NOT NULL AND dep_delay IS NOT NULL
)
SELECT origin_airport_code, count(*) AS adverse_flights, fair_flights,
       avg(dep_delay) AS adverse_delay, avg(baseline) AS expected_delay
FROM compared
WHERE weather_category_id BETWEEN 3 AND 12 AND baseline IS NOT NULL
GROUP BY origin_airport_code, fair_flights
