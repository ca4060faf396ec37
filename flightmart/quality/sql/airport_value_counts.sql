WITH matched AS (SELECT airport_type, timezone FROM (${airport_match_export}))
SELECT column_name, value, count(*) AS airports,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS position
FROM (UNPIVOT matched ON * INTO NAME column_name VALUE value)
GROUP BY column_name, value
