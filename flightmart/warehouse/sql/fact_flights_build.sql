WITH known_airports AS (${usable_airport_rows})
SELECT row_number() OVER (ORDER BY source_file, line_no) AS flight_id, ${fact_columns}
FROM (${enriched_lines})
WHERE kept
