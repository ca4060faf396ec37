SELECT flight_id, airline_name,
       origin_name, origin_city, origin_state, origin_timezone, origin_type, origin_latitude, origin_longitude,
       dest_name, dest_city, dest_state, dest_timezone, dest_type, dest_latitude, dest_longitude,
       flight_date, year, quarter, month, day_of_week, is_weekend, is_us_holiday,
       dep_hour, time_block, weather_category, is_adverse, arr_delay
FROM (${wide_facts})
