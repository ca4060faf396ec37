WITH complete AS (
    SELECT * REPLACE ([if(field IN ${missing_tokens}, NULL, field) FOR field IN fields] AS fields)
    FROM (${flight_csv_fields})
    WHERE is_record AND list_has_all(header, number_names || text_names)
), picked AS (
    SELECT file_name, line_no,
           [fields[list_position(header, name)] FOR name IN text_names] AS t,
           [if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
            FOR field IN [fields[list_position(header, name)] FOR name IN number_names]] AS n
    FROM complete
)
SELECT file_name, line_no, t[1] AS fl_date, t[2] AS op_unique_carrier, t[3] AS origin,
       t[4] AS origin_city_name, t[5] AS dest, try_cast(trunc(n[1]) AS INT) AS crs_dep_time,
       n[2] AS arr_delay, n[3] AS dep_delay, n[4] AS carrier_delay, n[5] AS weather_delay, n[6] AS nas_delay,
       n[7] AS security_delay, n[8] AS late_aircraft_delay, n[9] AS taxi_out, n[10] AS taxi_in,
       n[11] AS crs_elapsed_time, n[12] AS air_time, n[13] AS distance, n[14] AS cancelled, n[15] AS diverted,
       t[6] AS cancellation_code
FROM picked
