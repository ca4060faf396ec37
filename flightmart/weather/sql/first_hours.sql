SELECT * FROM (${clean_hours})
QUALIFY row_number() OVER (PARTITION BY airport_iata, obs_date, obs_hour ORDER BY line_no) = 1
