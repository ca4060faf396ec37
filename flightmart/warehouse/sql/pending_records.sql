SELECT * FROM flight_records WHERE source_file NOT IN (SELECT file_name FROM load_log WHERE status = 'SUCCESS')
