-- Each non-null airport code with the number of lines that use it at either end.
SELECT airport_code, count(*) AS flights
FROM (SELECT unnest(list_distinct([origin_airport_code, dest_airport_code])) AS airport_code FROM (${flight_clean}))
GROUP BY airport_code
