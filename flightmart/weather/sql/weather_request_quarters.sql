SELECT iata_code AS airport_iata,
       unnest([DATE '2022-07-01', DATE '2023-07-01']) AS start_date,
       unnest([DATE '2022-09-30', DATE '2023-09-30']) AS end_date,
       latitude_deg, longitude_deg, coalesce(timezone, 'America/New_York') AS timezone
FROM (${airport_match_export})
