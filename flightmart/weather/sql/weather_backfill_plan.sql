WITH uncovered AS (
    SELECT origin_airport_code AS airport_iata, flight_date, dep_hour,
           flight_date - (dense_rank() OVER (PARTITION BY origin_airport_code ORDER BY flight_date))::INT AS run
    FROM (${flight_clean})
    ANTI JOIN (${clean_hours}) AS w
        ON w.airport_iata = origin_airport_code AND obs_date = flight_date AND obs_hour = dep_hour
    WHERE origin_airport_code IS NOT NULL AND flight_date IS NOT NULL
)
SELECT airport_iata, min(flight_date) AS start_date, max(flight_date) AS end_date,
       count(DISTINCT (flight_date, dep_hour)) AS missing_hours, count(*) AS flights
FROM uncovered
GROUP BY airport_iata, run
