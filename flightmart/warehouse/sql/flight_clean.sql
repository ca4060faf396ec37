WITH raw AS (
    SELECT source_file, line_no, op_unique_carrier, origin, dest, cancellation_code AS code,
           split_part(trim(fl_date, ${white_space}), ' ', 1) AS day_text,
           floor(coalesce(crs_dep_time, 0) / 100) AS raw_hour,
           if(isnan(${flight_numbers}), NULL, ${flight_numbers})
    FROM flight_records
)
SELECT source_file, line_no,
       upper(trim(op_unique_carrier, ${white_space})) AS airline_code,
       upper(trim(origin, ${white_space})) AS origin_airport_code,
       upper(trim(dest, ${white_space})) AS dest_airport_code,
       CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') AND day_text NOT LIKE '%0000%'
            THEN try_strptime(day_text, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS flight_date,
       arr_delay, dep_delay,
       coalesce(carrier_delay, 0) AS carrier_delay, coalesce(weather_delay, 0) AS weather_delay,
       coalesce(nas_delay, 0) AS nas_delay, coalesce(security_delay, 0) AS security_delay,
       coalesce(late_aircraft_delay, 0) AS late_aircraft_delay,
       taxi_out, taxi_in, arr_delay + crs_elapsed_time - dep_delay AS elapsed_time,
       crs_elapsed_time, air_time, distance,
       least(greatest(if(raw_hour = 24, 0, raw_hour), 0), 23)::INT AS dep_hour,
       CASE WHEN dep_hour < 6 THEN 'Night' WHEN dep_hour < 12 THEN 'Morning'
            WHEN dep_hour < 18 THEN 'Afternoon' ELSE 'Evening' END AS time_block,
       if(trunc(raw.cancelled) <> 0, 1, 0) AS cancelled,
       trim(code, ${white_space}) AS cancellation_code,
       CASE code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
                 WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' END AS cancellation_reason,
       if(trunc(diverted) <> 0, 1, 0) AS diverted,
       if(trunc(raw.cancelled) <> 0, NULL, if(arr_delay > 15, 1, 0)) AS is_delayed
FROM raw
