-- Rules 1 to 18, with the date dimension made from the caller's flight_dates.
WITH dates AS (${date_members}), categories AS (${dim_weather_load}), figures AS (
    SELECT 'dim_airline' AS table_name, unnest(range(1, 5)) AS rule, unnest([
        count(*), count(*) - count(airline_name), count(*) FILTER (length(rtrim(airline_code, ' ')) > 2),
        (SELECT count(*) FROM (SELECT 1 FROM stored_airlines GROUP BY airline_code HAVING count(*) > 1))
    ])::DOUBLE AS value
    FROM stored_airlines
    UNION ALL
    SELECT 'dim_airport', unnest(range(5, 11)), unnest([
        count(*), (SELECT count(*) FROM (SELECT 1 FROM stored_airports GROUP BY airport_code HAVING count(*) > 1)),
        count(*) - count(latitude + longitude), count(*) - count(timezone),
        count(*) FILTER (length(rtrim(state, ' ')) <> 2), 100 * count(airport_name) / nullif(count(*), 0)])
    FROM stored_airports
    UNION ALL
    SELECT 'dim_date', unnest(range(11, 15)), unnest([
        count(*), count(*) - count(DISTINCT flight_date), count(*) FILTER (is_us_holiday = 1),
        count(*) FILTER (quarter <> 3 OR year NOT IN (2022, 2023))])
    FROM dates
    UNION ALL
    SELECT 'dim_weather', unnest(range(15, 19)), unnest([
        count(*), count(*) - count(DISTINCT category_id), count(*) - count(weather_category),
        count(*) FILTER (is_adverse NOT IN (0, 1))])
    FROM categories
)
SELECT rule::INT AS rule, table_name, value,
       CASE rule WHEN 1 THEN value = 17 WHEN 5 THEN value >= 360 WHEN 10 THEN value >= 99.5 WHEN 11 THEN value = 184
                 WHEN 13 THEN value = 4 WHEN 15 THEN value = 13 ELSE value = 0 END IS TRUE AS passed
FROM figures
