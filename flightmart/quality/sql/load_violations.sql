WITH known_airports AS (${usable_airport_rows}), known_airlines AS (${dim_airline_load})
${line_violations}
