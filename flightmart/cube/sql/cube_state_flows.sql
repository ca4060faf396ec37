SELECT CASE grouping(origin_state, dest_state) WHEN 0 THEN 'pair' WHEN 1 THEN 'origin' ELSE 'dest' END AS level,
       origin_state, dest_state, count(*) AS flights,
       sum(arr_delay) AS arr_delay, sum(dep_delay) AS dep_delay, sum(distance) AS distance
FROM (${wide_facts})
GROUP BY GROUPING SETS ((origin_state, dest_state), (origin_state), (dest_state))
