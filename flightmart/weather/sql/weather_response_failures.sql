SELECT response_id, airport_iata, start_date, end_date, failure,
       CASE WHEN failure = 'no_hourly'
            THEN if(json_type(document, '$.reason') = 'VARCHAR', document ->> '$.reason', '?') END AS reason
FROM (${judged_responses})
WHERE failure IS NOT NULL
