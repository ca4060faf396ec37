WITH flight_dates AS (SELECT flight_date FROM stored_flights), typed_days AS (
    SELECT flight_date,
           CASE WHEN is_us_holiday = 1 THEN 'holiday' WHEN is_weekend = 1 THEN 'weekend' ELSE 'workday' END AS day_type,
           count(*) OVER (PARTITION BY day_type) AS days
    FROM (${date_members})
)
SELECT day_type, time_block, days, count(*) AS flights, count(*) / days AS flights_per_day,
       ${delayed_pct} AS delayed_pct, avg(dep_delay) AS mean_dep_delay
FROM stored_flights JOIN typed_days USING (flight_date)
GROUP BY day_type, time_block, days
