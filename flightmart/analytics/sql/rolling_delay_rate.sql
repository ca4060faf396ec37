WITH days AS (
    SELECT origin_airport_code, flight_date, count(*) AS flights,
           count(is_delayed) AS rated, count(*) FILTER (is_delayed = 1) AS delayed
    FROM stored_flights
    GROUP BY ALL
)
SELECT own.origin_airport_code, own.flight_date, own.flights,
       sum(recent.rated)::BIGINT AS rated_7d, sum(recent.delayed)::BIGINT AS delayed_7d,
       100 * delayed_7d / nullif(rated_7d, 0) AS delayed_pct_7d,
       (delayed_pct_7d < 20 OR delayed_pct_7d > 40) IS TRUE AS outside_band
FROM days AS own
JOIN days AS recent ON recent.origin_airport_code = own.origin_airport_code
    AND recent.flight_date BETWEEN own.flight_date - 6 AND own.flight_date
GROUP BY 1, 2, 3
