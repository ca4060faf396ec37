SELECT ${weather_category} AS weather_category, count(*) AS flights,
       count(*) FILTER (cancelled = 1) AS cancellations, count(*) FILTER (diverted = 1) AS diversions,
       count(*) FILTER (cancelled = 1 AND cancellation_reason = 'Carrier') AS by_carrier,
       count(*) FILTER (cancelled = 1 AND cancellation_reason = 'Weather') AS by_weather,
       count(*) FILTER (cancelled = 1 AND cancellation_reason = 'National Air System') AS by_nas,
       count(*) FILTER (cancelled = 1 AND cancellation_reason = 'Security') AS by_security,
       cancellations - by_carrier - by_weather - by_nas - by_security AS by_unstated,
       100 * cancellations / flights AS cancelled_pct
FROM stored_flights
GROUP BY 1
