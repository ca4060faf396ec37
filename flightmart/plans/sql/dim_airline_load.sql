SELECT * FROM (${first_airline_names})
WHERE length(airline_code) <= 2 AND airline_name <> ''
  AND airline_code IN (SELECT airline_code FROM (${flight_clean}))
