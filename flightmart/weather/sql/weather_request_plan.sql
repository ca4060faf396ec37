WITH flights AS (${flight_clean})
SELECT iata_code AS airport_iata,
       (SELECT min(flight_date) FROM flights) AS start_date, (SELECT max(flight_date) FROM flights) AS end_date,
       latitude_deg, longitude_deg, timezone
FROM (${airport_match_export})
WHERE timezone IS NOT NULL AND EXISTS (SELECT 1 FROM flights WHERE flight_date IS NOT NULL)
