WITH members AS (
    SELECT 'airline' AS role, airline_code AS member_key, airline_name AS member_name FROM stored_airlines
    UNION ALL VALUES ('airline', 'Unknown', 'Unknown')
    UNION ALL SELECT unnest(['origin', 'dest']), airport_code, airport_name FROM (${airports_with_unknown})
), uses AS (
    SELECT flight_id, unnest(['airline', 'origin', 'dest']) AS role,
           unnest([airline_code, origin_airport_code, dest_airport_code]) AS member_key
    FROM (${wide_facts})
)
SELECT role, member_key, member_name,
       row_number() OVER (PARTITION BY role ORDER BY member_key = 'Unknown', member_key) AS position,
       count(flight_id) AS flights
FROM members LEFT JOIN uses USING (role, member_key)
GROUP BY role, member_key, member_name
