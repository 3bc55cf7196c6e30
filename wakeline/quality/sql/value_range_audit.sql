-- uses: silver
WITH limits (field, low, high, marker) AS (
    VALUES
        ('latitude', -90, 90, 91),
        ('longitude', -180, 180, 181),
        ('sog', 0, 102.2, 102.3),
        ('cog', 0, 359.9, 360),
        ('heading', 0, 359, 511),
        ('draught', 0.1, 25.5, 0)
),
readings AS (
    FROM silver UNPIVOT INCLUDE NULLS (value FOR field IN (latitude, longitude, sog, cog, heading, draught))
)
SELECT
    report_date,
    field,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value = marker) AS n_unavailable,
    count(*) FILTER (value BETWEEN low AND high) AS n_valid,
    count(*) FILTER (value <> marker AND value NOT BETWEEN low AND high) AS n_invalid,
    count(DISTINCT mmsi) FILTER (value <> marker AND value NOT BETWEEN low AND high) AS n_vessels_invalid
FROM readings
JOIN limits USING (field)
GROUP BY ALL
