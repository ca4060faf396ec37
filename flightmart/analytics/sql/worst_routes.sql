SELECT origin_airport_code,
       (row_number() OVER (
           PARTITION BY origin_airport_code ORDER BY avg(arr_delay) DESC, count(*) DESC, dest_airport_code
       ))::INT AS position,
       dest_airport_code, count(*) AS flights, avg(arr_delay) AS mean_arr_delay
FROM stored_flights
WHERE origin_airport_code IS NOT NULL AND dest_airport_code IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin_airport_code, dest_airport_code
HAVING count(*) >= 10
QUALIFY position <= 3
