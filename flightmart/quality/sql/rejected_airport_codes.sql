SELECT source_file, role, airport_code, count(*) AS flights, min(line_no) AS first_line_no
FROM (
    SELECT source_file, line_no, unnest(['origin', 'dest']) AS role,
           unnest([origin_airport_code, dest_airport_code]) AS airport_code,
           unnest([origin_unknown, dest_unknown]) AS is_unknown
    FROM (${rejected_flights})
)
WHERE is_unknown
GROUP BY ALL
