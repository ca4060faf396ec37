SELECT airport_code, airport_name, city,
       string_split(iso_region, '-')[if(split_part(iso_region, '-', 1) = 'US', 2, 1)] AS state,
       latitude_deg::VARCHAR::DECIMAL(9, 6) AS latitude, longitude_deg::VARCHAR::DECIMAL(9, 6) AS longitude,
       timezone, airport_type
FROM (${usable_airport_rows})
JOIN (${airport_time_zones}) USING (line_no)
JOIN (${airport_usage}) USING (airport_code)
LEFT JOIN (${first_departures}) USING (airport_code)
QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY line_no) = 1
