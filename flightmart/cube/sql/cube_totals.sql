SELECT ${measures}
FROM stored_flights
