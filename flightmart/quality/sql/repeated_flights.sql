SELECT airline_code, origin_airport_code, dest_airport_code, flight_date, crs_dep_time,
       count(*) AS copies, count(DISTINCT source_file) AS files, min(source_file) AS first_file,
       first(line_no ORDER BY source_file, line_no) AS first_line_no
FROM (${flight_clean}) JOIN flight_records USING (source_file, line_no)
WHERE airline_code || origin_airport_code || dest_airport_code || flight_date || crs_dep_time IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
