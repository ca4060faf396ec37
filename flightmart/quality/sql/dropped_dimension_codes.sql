WITH listed AS (SELECT upper(trim(iata_code, ${white_space})) AS code, * FROM airport_directory), reasons AS (
    SELECT 'airline' AS dimension, airline_code AS code,
           CASE WHEN airline_name IS NULL THEN 'not_listed' WHEN length(airline_code) > 2 THEN 'code_too_long'
                WHEN airline_name = '' THEN 'blank_name' END AS reason,
           count(*) AS flights
    FROM (${flight_clean}) LEFT JOIN (${first_airline_names}) USING (airline_code)
    WHERE airline_code IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'airport', airport_code,
           CASE WHEN airport_code NOT IN (SELECT code FROM listed WHERE code <> '') THEN 'not_listed'
                WHEN airport_code NOT IN (
                    SELECT code FROM listed WHERE code <> '' AND iso_country IN ('US', 'PR', 'VI', 'MP'))
                THEN 'other_country'
                WHEN airport_code NOT IN (SELECT airport_code FROM (${usable_airport_rows})) THEN 'no_coordinates' END,
           flights
    FROM (${airport_usage})
)
SELECT * FROM reasons WHERE reason IS NOT NULL
