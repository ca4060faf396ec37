SELECT airport_code, flights, city
FROM (${airport_usage}) LEFT JOIN (${first_departures}) USING (airport_code)
