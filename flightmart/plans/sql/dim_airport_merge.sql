WITH flight_records AS (${pending_records}), incoming AS (${dim_airport_load})
SELECT incoming.* REPLACE (coalesce(known.city, incoming.city) AS city),
       if(known.airport_code IS NULL, 'inserted', 'refreshed') AS change
FROM incoming LEFT JOIN stored_airports AS known ON known.airport_code = incoming.airport_code
UNION ALL BY NAME
SELECT *, 'kept' AS change FROM stored_airports ANTI JOIN incoming USING (airport_code)
