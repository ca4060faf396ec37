WITH known_airports AS (${usable_airport_rows})
SELECT source_file, count(*) AS lines, count(*) FILTER (kept) AS facts, lines - facts AS rejected,
       100 * count(weather_category_id) FILTER (kept) / nullif(facts, 0) AS weather_pct,
       100 * count(*) FILTER (kept AND is_delayed = 1) / nullif(count(is_delayed) FILTER (kept), 0) AS delayed_pct,
       count(*) FILTER (kept AND cancelled + diverted = 0 AND arr_delay IS NULL) AS missing_arr_delay,
       (weather_pct >= 99) IS TRUE AS weather_ok, (delayed_pct BETWEEN 20 AND 40) IS TRUE AS delayed_ok,
       missing_arr_delay = 0 AS arr_delay_ok
FROM (${enriched_lines})
GROUP BY source_file
