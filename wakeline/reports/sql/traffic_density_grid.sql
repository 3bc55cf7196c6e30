-- uses: silver
SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::INTEGER AS cell_y,
    floor(longitude * cells_per_degree)::INTEGER AS cell_x,
    count(*) AS n_reports,
    count(DISTINCT mmsi) AS n_vessels,
    avg(sog) FILTER (sog BETWEEN 0 AND 102.2) AS mean_sog
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM silver)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
