-- The exact similarity of every two footprints that overlap, which the approximate search is held to.
-- uses: fixes
WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY mmsi) AS n_cells
    FROM (SELECT DISTINCT mmsi, floor(latitude * 16) AS cell_y, floor(longitude * 16) AS cell_x FROM fixes)
    QUALIFY n_cells >= 10
)
SELECT a.mmsi, a.n_cells, b.mmsi AS similar_mmsi, count(*) / (a.n_cells + b.n_cells - count(*)) AS similarity
FROM footprints AS a
JOIN footprints AS b USING (cell_y, cell_x)
WHERE a.mmsi <> b.mmsi
GROUP BY a.mmsi, a.n_cells, b.mmsi, b.n_cells
