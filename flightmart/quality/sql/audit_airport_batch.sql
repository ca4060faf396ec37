WITH members AS (${dim_airport_load})
SELECT count(*) AS codes_seen, count(members.airport_code) AS airports, codes_seen - airports AS dropped,
       (SELECT count(*) FROM (${usable_airport_rows}) SEMI JOIN members USING (airport_code)) - airports
           AS duplicate_rows,
       airports - count(timezone) AS without_zone, count(*) FILTER (length(state) <> 2) AS bad_state,
       100 * count(airport_name) / nullif(codes_seen, 0) AS named_pct, (named_pct >= 99.499) IS TRUE AS coverage_ok
FROM (${airport_usage}) AS seen LEFT JOIN members ON members.airport_code = seen.airport_code
