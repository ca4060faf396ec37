SELECT CASE grouping(year, quarter, month) WHEN 7 THEN 'all' WHEN 3 THEN 'year' WHEN 1 THEN 'quarter'
            ELSE 'month' END AS level,
       year, quarter, month, ${measures}
FROM (${wide_facts})
GROUP BY ROLLUP (year, quarter, month)
