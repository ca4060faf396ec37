-- The WMO weather interpretation codes, grouped into the warehouse's categories.
SELECT *, (category_id >= 3)::INT AS is_adverse,
       (SELECT count(*) FROM stored_flights WHERE weather_category_id = category_id) AS flights
FROM (VALUES
    (0, 0, 0, 'Clear sky', 'Clear'),
    (1, 1, 3, 'Clear sky / Mainly clear, partly cloudy, and overcast', 'Clear'),
    (2, 45, 48, 'Fog and depositing rime fog', 'Fog'),
    (3, 51, 55, 'Drizzle: Light, moderate, and dense intensity', 'Rain'),
    (4, 56, 57, 'Freezing Drizzle: Light and dense intensity', 'Freezing Rain'),
    (5, 61, 65, 'Rain: Slight, moderate and heavy intensity', 'Rain'),
    (6, 66, 67, 'Freezing Rain: Light and heavy intensity', 'Freezing Rain'),
    (7, 71, 75, 'Snow fall: Slight, moderate, and heavy intensity', 'Snow'),
    (8, 77, 77, 'Snow grains', 'Snow'),
    (9, 80, 82, 'Rain showers: Slight, moderate, and violent', 'Rain'),
    (10, 85, 86, 'Snow showers slight and heavy', 'Snow'),
    (11, 95, 95, 'Thunderstorm: Slight or moderate', 'Storm'),
    (12, 96, 99, 'Thunderstorm with slight and heavy hail', 'Storm')
) AS categories (category_id, wmo_code_from, wmo_code_to, wmo_description, weather_category)
