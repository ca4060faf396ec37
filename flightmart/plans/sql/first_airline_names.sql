SELECT upper(trim(iata_code, ${white_space})) AS airline_code,
       trim(arg_min(airline_name, line_no), ${white_space}) AS airline_name
FROM airline_directory
WHERE iata_code IS NOT NULL AND airline_directory.airline_name IS NOT NULL
GROUP BY 1
