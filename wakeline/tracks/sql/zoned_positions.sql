-- Each reported position with each zone that holds it: an eastward ray crosses an odd number of edges.
WITH edges AS (
    SELECT zone_id, unnest(corners) AS a, unnest(corners[2:] || corners[:1]) AS b FROM sea_zones
)
SELECT zone_id, latitude, longitude
FROM (SELECT DISTINCT latitude, longitude FROM ais_reports)
JOIN edges ON latitude >= least(a.latitude, b.latitude) AND latitude < greatest(a.latitude, b.latitude)
GROUP BY ALL
HAVING count(*) FILTER (
    longitude < a.longitude + (b.longitude - a.longitude) * ((latitude - a.latitude) / (b.latitude - a.latitude))
) % 2 = 1
