SELECT file_name, if(marked, TIMESTAMP '2024-01-01', loaded_at) AS loaded_at, records_loaded,
       if(marked, 'SUCCESS', status) AS status
FROM load_log
FULL JOIN (SELECT DISTINCT source_file AS file_name, true AS marked FROM flight_records) USING (file_name)
