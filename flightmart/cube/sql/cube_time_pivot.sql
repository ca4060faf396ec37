SELECT month(flight_date)::INT AS month, dayname(flight_date) AS day_of_week, count(*) AS flights,
       count(*) FILTER (time_block = 'Night') AS night_flights,
       count(*) FILTER (time_block = 'Morning') AS morning_flights,
       count(*) FILTER (time_block = 'Afternoon') AS afternoon_flights,
       count(*) FILTER (time_block = 'Evening') AS evening_flights,
       sum(dep_delay) FILTER (time_block = 'Night') AS night_delay,
       sum(dep_delay) FILTER (time_block = 'Morning') AS morning_delay,
       sum(dep_delay) FILTER (time_block = 'Afternoon') AS afternoon_delay,
       sum(dep_delay) FILTER (time_block = 'Evening') AS evening_delay
FROM stored_flights
GROUP BY 1, 2
