SELECT upper(trim(iata_code, ${white_space})) AS airport_code, *
FROM airport_directory
WHERE iso_country IN ('US', 'PR', 'VI', 'MP') AND airport_code <> ''
  AND NOT isnan(latitude_deg) AND NOT isnan(longitude_deg)
