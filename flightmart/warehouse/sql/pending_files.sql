SELECT source_file AS file_name, row_number() OVER (ORDER BY source_file) AS load_order,
       status AS last_status, count(*) AS line_count
FROM (${pending_records}) LEFT JOIN load_log ON load_log.file_name = source_file
GROUP BY source_file, status
