SELECT * FROM (${fact_flights_build})
WHERE source_file < ALL (SELECT DISTINCT source_file FROM (${load_violations}))
