WITH ends AS (
    SELECT source_file, line_no, unnest(['origin', 'dest']) AS role,
           unnest([origin_airport_code, dest_airport_code]) AS airport_code
    FROM (${flight_clean})
)
SELECT source_file, role, airport_code, count(*) AS flights, min(line_no) AS first_line_no
FROM ends ANTI JOIN stored_airports USING (airport_code)
GROUP BY ALL
