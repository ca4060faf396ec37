SELECT d.iata_code, airport_name, municipality, iso_region,
       if(isnan(latitude_deg), NULL, latitude_deg) AS latitude_deg,
       if(isnan(longitude_deg), NULL, longitude_deg) AS longitude_deg,
       airport_type, replace(iso_region, 'US-', '') AS state, timezone
FROM airport_directory AS d JOIN (${airport_time_zones}) USING (line_no)
WHERE iso_country IN ('US', 'PR', 'VI', 'MP') AND d.iata_code <> ''
  AND d.iata_code IN (SELECT origin FROM flight_records UNION SELECT dest FROM flight_records)
QUALIFY row_number() OVER (PARTITION BY d.iata_code ORDER BY line_no) = 1
