WITH lines AS (
    SELECT file_name, is_record, len(fields) <> len(header) AS is_ragged,
           list_sort([name FOR name IN number_names || text_names IF name NOT IN header]) AS missing_columns,
           list_sort([name FOR name IN header IF NOT list_contains(number_names || text_names, name)]) AS extra_columns,
           len([field FOR field IN [fields[list_position(header, name)] FOR name IN number_names]
                IF field NOT IN ${missing_tokens}
                   AND NOT regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')]) > 0 AS has_bad_number
    FROM (${flight_csv_fields})
)
SELECT file_name, missing_columns, extra_columns,
       count(*) FILTER (is_record) AS records,
       count(*) FILTER (is_record AND is_ragged) AS ragged_records,
       count(*) FILTER (is_record AND has_bad_number) AS bad_number_records,
       len(missing_columns) = 0 AND bad_number_records = 0 AS readable
FROM lines
GROUP BY file_name, missing_columns, extra_columns
