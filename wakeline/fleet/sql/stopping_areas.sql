-- uses: fixes
WITH RECURSIVE stays AS (
    SELECT DISTINCT
        [floor(latitude * 128)::INTEGER, floor(if(longitude = 180, -180, longitude) * 128)::INTEGER] AS cell,
        mmsi
    FROM fixes
    WHERE sog >= 0 AND sog < 0.5
),
busy AS (SELECT cell, count(*) AS n_vessels FROM stays GROUP BY cell HAVING n_vessels >= 2),
reach (cell, reached) AS (
    SELECT cell, cell FROM busy
    UNION
    SELECT reach.cell, busy.cell
    FROM reach
    JOIN busy ON busy.cell[1] BETWEEN reached[1] - 1 AND reached[1] + 1
    WHERE abs(busy.cell[2] - reached[2]) IN (0, 1, 360 * 128 - 1)
)
SELECT
    busy.cell[1] AS cell_y,
    busy.cell[2] AS cell_x,
    n_vessels,
    min(reached)[1] AS area_y,
    min(reached)[2] AS area_x,
    count(DISTINCT reached) AS area_cells,
    count(DISTINCT mmsi) AS area_vessels
FROM busy
JOIN reach USING (cell)
JOIN stays ON stays.cell = reached
GROUP BY busy.cell, n_vessels
