-- The faults of every line, against the caller's known_airports and known_airlines.
SELECT * FROM (
    SELECT source_file, line_no, unnest([
        if(flight_date IS NULL, 'bad_date', NULL),
        if(kept AND airline_code IS NOT NULL AND airline_code NOT IN (SELECT airline_code FROM known_airlines),
           'unknown_airline', NULL),
        if(kept AND length(cancellation_code) > 1, 'long_cancellation_code', NULL),
        if(kept AND overflows, 'weather_overflow', NULL)]) AS violation
    FROM (${enriched_lines})
)
WHERE violation IS NOT NULL
