-- Every line as a list of unquoted fields, beside the header of its file.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM flight_csv_lines
), split AS (
    SELECT *, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(
            if(is_header, ltrim(line_text, chr(65279)), line_text) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM marked
)
SELECT line.file_name, line.line_no, line.fields, head.fields AS header,
       NOT line.is_header AND line.line_text <> '' AS is_record,
       ['CRS_DEP_TIME', 'ARR_DELAY', 'DEP_DELAY', 'CARRIER_DELAY', 'WEATHER_DELAY', 'NAS_DELAY',
        'SECURITY_DELAY', 'LATE_AIRCRAFT_DELAY', 'TAXI_OUT', 'TAXI_IN', 'CRS_ELAPSED_TIME', 'AIR_TIME',
        'DISTANCE', 'CANCELLED', 'DIVERTED'] AS number_names,
       ['FL_DATE', 'OP_UNIQUE_CARRIER', 'ORIGIN', 'ORIGIN_CITY_NAME', 'DEST', 'CANCELLATION_CODE'] AS text_names
FROM split AS line JOIN split AS head ON head.file_name = line.file_name AND head.is_header
