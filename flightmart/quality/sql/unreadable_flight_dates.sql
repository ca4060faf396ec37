SELECT source_file, fl_date, count(*) AS lines, min(line_no) AS first_line_no
FROM flight_records JOIN (${flight_clean}) USING (source_file, line_no)
WHERE flight_date IS NULL
GROUP BY ALL
