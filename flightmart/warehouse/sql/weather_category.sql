CASE WHEN weather_category_id IN (0, 1) THEN 'Clear' WHEN weather_category_id = 2 THEN 'Fog'
     WHEN weather_category_id IN (3, 5, 9) THEN 'Rain' WHEN weather_category_id IN (4, 6) THEN 'Freezing Rain'
     WHEN weather_category_id IN (7, 8, 10) THEN 'Snow' WHEN weather_category_id IN (11, 12) THEN 'Storm'
     ELSE 'Unknown' END
