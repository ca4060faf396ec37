-- Each distinct response with its parsed body, and its failure if it has one.
WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS document FROM weather_responses
), arrays AS (
    SELECT *, document ->> '$.hourly.time[*]' AS times,
           json_extract(document, ['$.hourly.temperature_2m', '$.hourly.precipitation',
                                   '$.hourly.windspeed_10m', '$.hourly.weathercode']) AS readings
    FROM parsed
)
SELECT *, CASE
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN coalesce(json_type(document, '$.hourly'), 'NULL') = 'NULL' THEN 'no_hourly'
    WHEN json_type(document, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
        OR len([t FOR t IN times IF length(t) = 16 AND try_strptime(t, '%Y-%m-%dT%H:%M') IS NOT NULL]) < len(times)
        OR len([r FOR r IN readings IF json_type(r) <> 'NULL' AND (
               json_type(r) <> 'ARRAY' OR json_array_length(r) <> len(times)
               OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(r, '$[*]')))]) > 0
    THEN 'bad_hourly'
END AS failure
FROM arrays
