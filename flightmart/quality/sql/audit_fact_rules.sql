WITH figures AS (
    SELECT unnest([19] || range(25, 35)) AS rule, unnest([
        count(*),
        count(*) FILTER (is_delayed = 1 AND arr_delay <= 15),
        count(*) - count(carrier_delay),
        100 * count(weather_category_id) / nullif(count(*), 0),
        count(*) - count(cancelled),
        count(cancellation_reason) FILTER (cancelled = 0),
        count(*) - count(diverted),
        count(*) FILTER (distance <= 0),
        count(*) FILTER (air_time <= 0),
        count(*) FILTER (quarter(flight_date) <> 3 OR year(flight_date) NOT IN (2022, 2023)),
        ${delayed_pct}::VARCHAR::DECIMAL(5, 2)::DOUBLE]) AS value
    FROM stored_flights
    UNION ALL
    SELECT unnest(range(20, 25)), unnest([
        count(*) FILTER (role = 'airline'), count(*) FILTER (role = 'origin'), count(*) FILTER (role = 'dest'),
        count(*) FILTER (role = 'date'), count(*) FILTER (role = 'weather')])
    FROM (${orphan_facts})
)
SELECT rule::INT AS rule, 'fact_flights' AS table_name, value,
       CASE rule WHEN 19 THEN value >= 3500000 WHEN 27 THEN value >= 99 WHEN 34 THEN value BETWEEN 20 AND 40
                 ELSE value = 0 END IS TRUE AS passed
FROM figures
