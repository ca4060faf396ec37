SELECT airline_name, dest_state, ${measures}
FROM (${wide_facts})
WHERE year = 2023 AND is_adverse = 1 AND origin_type = 'large_airport'
GROUP BY airline_name, dest_state
