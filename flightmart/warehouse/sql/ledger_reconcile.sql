SELECT file_name, status, records_loaded, count(flight_id) AS fact_rows,
       CASE WHEN status IS DISTINCT FROM 'SUCCESS' THEN if(fact_rows > 0, 'leftover_facts', 'not_loaded')
            WHEN records_loaded IS NULL THEN 'count_unknown'
            ELSE if(records_loaded = fact_rows, 'ok', 'count_differs') END AS finding
FROM load_log FULL JOIN (SELECT source_file AS file_name, flight_id FROM stored_flights) USING (file_name)
GROUP BY 1, 2, 3
