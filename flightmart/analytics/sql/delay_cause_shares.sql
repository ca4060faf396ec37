WITH causes AS (
    SELECT airline_code, year(flight_date)::INT AS year, month(flight_date)::INT AS month,
           unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
           unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS delay
    FROM stored_flights
), sums AS (
    SELECT airline_code, year, month, cause, sum(coalesce(delay, 0)) AS minutes,
           count(*) FILTER (delay > 0) AS flights_affected
    FROM causes
    GROUP BY ALL
)
SELECT *, 100 * minutes / nullif(sum(minutes) OVER (PARTITION BY airline_code, year, month), 0) AS share_pct
FROM sums
