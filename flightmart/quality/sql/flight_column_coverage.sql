WITH filled AS (
    SELECT source_file, count(*) AS row_count,
           count(COLUMNS('^(fl_date|op_unique_carrier|origin.*|dest|crs_dep_time|cancellation_code)$')),
           count(if(isnan(${flight_numbers}), NULL, ${flight_numbers}))
    FROM flight_records
    GROUP BY source_file
)
SELECT source_file, column_name, row_count, row_count - present AS missing_count,
       100 * present / row_count AS coverage_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (source_file, row_count)) INTO NAME column_name VALUE present)
