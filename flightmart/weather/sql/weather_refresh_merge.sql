WITH versions AS (
    SELECT * EXCLUDE (line_no), NULL::BIGINT AS response_id FROM (${first_hours})
    UNION ALL BY NAME
    SELECT * FROM (${stream_weather_upsert})
)
SELECT *, CASE WHEN response_id IS NULL THEN 'kept'
               WHEN count(*) OVER same_hour = 2 THEN 'replaced'
               ELSE 'inserted' END AS change
FROM versions
WINDOW same_hour AS (PARTITION BY airport_iata, obs_date, obs_hour)
QUALIFY response_id IS NOT NULL OR count(*) OVER same_hour = 1
