SELECT airport_code, trim(regexp_extract(origin_city_name, '^[^,]*'), ${white_space}) AS city
FROM (SELECT *, upper(trim(origin, ${white_space})) AS airport_code FROM flight_records)
QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY source_file, line_no) = 1
