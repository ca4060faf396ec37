WITH names AS (
    SELECT unnest(['temperature_2m', 'precipitation', 'windspeed_10m', 'weathercode']) AS column_name
), readings AS (
    UNPIVOT (SELECT ${readings_without_nan} FROM weather_hourly) ON * INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM names LEFT JOIN readings USING (column_name)
GROUP BY column_name
