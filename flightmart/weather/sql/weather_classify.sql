SELECT * EXCLUDE (line_no),
       CASE WHEN trunc(weathercode) = 0 THEN 0
            WHEN trunc(weathercode) <= 99 THEN 1 + len([
                bound FOR bound IN [3, 48, 55, 57, 65, 67, 75, 77, 82, 86, 95, 99] IF bound < trunc(weathercode)])
       END::INT AS weather_category_id
FROM (${first_hours})
