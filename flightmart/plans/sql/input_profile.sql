WITH airports AS (${airport_match_export}), airport_columns AS (
    SELECT {'data_type': typeof(any_value(COLUMNS(*))), 'row_count': count(*), 'present': count(COLUMNS(*))}
    FROM airports
), weather_columns AS (
    SELECT {'data_type': typeof(any_value(COLUMNS(*))), 'row_count': count(*), 'present': count(COLUMNS(*))}
    FROM (SELECT * REPLACE (${readings_without_nan}) FROM weather_hourly)
), profiles AS (
    SELECT 'matched_airports' AS table_name, * FROM (UNPIVOT airport_columns ON * INTO NAME column_name VALUE p)
    UNION ALL
    SELECT 'weather_hourly', * FROM (UNPIVOT weather_columns ON * INTO NAME column_name VALUE p)
)
SELECT table_name, column_name,
       CASE p.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(p.data_type) END AS data_type,
       p.row_count, (count(*) OVER (PARTITION BY table_name))::INT AS column_count,
       p.row_count - p.present AS missing_count
FROM profiles
