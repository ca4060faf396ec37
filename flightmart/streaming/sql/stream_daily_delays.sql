SELECT flight_date, airline_code, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancellations,
       count(*) FILTER (is_delayed = 1) AS delayed, sum(arr_delay) AS arr_delay
FROM (${flight_clean})
GROUP BY flight_date, airline_code
