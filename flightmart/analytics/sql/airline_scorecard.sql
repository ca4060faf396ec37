WITH figures AS (
    SELECT year(flight_date)::INT AS year, airline_code, airline_name, count(*) AS flights,
           100 * count(*) FILTER (cancelled = 1) / count(*) AS cancelled_pct,
           100 * count(*) FILTER (diverted = 1) / count(*) AS diverted_pct,
           ${delayed_pct} AS delayed_pct, avg(arr_delay) AS mean_arr_delay,
           quantile_cont(arr_delay, 0.5) AS median_arr_delay, quantile_cont(arr_delay, 0.9) AS p90_arr_delay
    FROM stored_flights JOIN stored_airlines USING (airline_code)
    WHERE flight_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN delayed_pct IS NOT NULL THEN 1 + (
    SELECT count(*) FROM figures AS rival WHERE rival.year = own.year AND rival.delayed_pct < own.delayed_pct
) END::INT AS punctuality_rank
FROM figures AS own
