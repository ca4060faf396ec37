WITH rings AS (
    SELECT polygon, timezone, unnest(rings) AS ring
    FROM (SELECT row_number() OVER () AS polygon, * FROM zone_polygons)
), edges AS (
    SELECT polygon, timezone, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
), banded AS (
    SELECT *, unnest(generate_series(floor(least(a.lat, b.lat) * 4)::INT, floor(greatest(a.lat, b.lat) * 4)::INT))
        AS band
    FROM edges
), inside AS (
    SELECT line_no, timezone
    FROM airport_directory
    JOIN banded ON band = floor(latitude_deg * 4) AND (a.lat > latitude_deg) <> (b.lat > latitude_deg)
    GROUP BY line_no, polygon, timezone
    HAVING count(*) FILTER (
        longitude_deg < a.lon + (latitude_deg - a.lat) * (b.lon - a.lon) / nullif(b.lat - a.lat, 0)) % 2 = 1
)
SELECT line_no, iata_code, min(timezone) AS timezone
FROM airport_directory LEFT JOIN inside USING (line_no)
GROUP BY line_no, iata_code
