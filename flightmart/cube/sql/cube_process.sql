SELECT airline_code, origin_airport_code, dest_airport_code, flight_date, weather_category_id, ${measures}
FROM (${wide_facts})
GROUP BY 1, 2, 3, 4, 5
