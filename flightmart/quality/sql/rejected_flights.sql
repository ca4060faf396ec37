WITH known_airports AS (${usable_airport_rows}), flagged AS (
    SELECT source_file, line_no, origin_airport_code, dest_airport_code,
           (origin_airport_code IN (SELECT airport_code FROM known_airports)) IS NOT TRUE AS origin_unknown,
           (dest_airport_code IN (SELECT airport_code FROM known_airports)) IS NOT TRUE AS dest_unknown
    FROM (${flight_clean})
)
SELECT * FROM flagged WHERE origin_unknown OR dest_unknown
