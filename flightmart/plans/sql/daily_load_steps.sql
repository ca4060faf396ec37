-- Common table expressions for a load of the pending files on top of the stored tables.
flight_records AS (${pending_records}),
known_airports AS (${dim_airport_merge}),
known_airlines AS (${dim_airline_merge}),
faulty_files AS (SELECT DISTINCT source_file FROM (${line_violations})),
remaining AS (SELECT * FROM stored_flights ANTI JOIN flight_records USING (source_file)),
added AS (
    SELECT (SELECT coalesce(max(flight_id), 0) FROM remaining)
           + row_number() OVER (ORDER BY source_file, line_no) AS flight_id, ${fact_columns}
    FROM (${enriched_lines})
    WHERE kept AND source_file < ALL (SELECT source_file FROM faulty_files)
)
