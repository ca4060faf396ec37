SELECT coalesce(a.airline_code, 'Unknown') AS airline_code, coalesce(airline_name, 'Unknown') AS airline_name,
       ${weather_category} AS weather_category,
       count(*) AS flights, sum(arr_delay) AS arr_delay, ${delayed_pct} AS delayed_pct
FROM (${fact_flights_build}) AS f
LEFT JOIN (${dim_airline_load}) AS a ON a.airline_code = f.airline_code
GROUP BY 1, 2, 3
