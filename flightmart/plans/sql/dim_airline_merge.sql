WITH flight_records AS (${pending_records})
SELECT airline_code, coalesce(incoming.airline_name, known.airline_name) AS airline_name,
       CASE WHEN known.airline_name IS NULL THEN 'inserted' WHEN incoming.airline_name IS NULL THEN 'kept'
            ELSE if(incoming.airline_name = known.airline_name, 'unchanged', 'updated') END AS change
FROM stored_airlines AS known FULL JOIN (${dim_airline_load}) AS incoming USING (airline_code)
