WITH months AS (
    SELECT origin_airport_code, year(flight_date)::INT AS year, month(flight_date)::INT AS month,
           count(*) AS flights, ${delayed_pct} AS delayed_pct
    FROM stored_flights
    WHERE origin_airport_code IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT own.*, earlier.flights AS prior_flights, earlier.delayed_pct AS prior_delayed_pct,
       100 * (own.flights - earlier.flights) / earlier.flights AS growth_pct
FROM months AS own
LEFT JOIN months AS earlier ON earlier.origin_airport_code = own.origin_airport_code
    AND earlier.month = own.month AND earlier.year = own.year - 1
