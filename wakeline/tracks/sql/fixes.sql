-- One silver row per vessel and second, numbered along the vessel's track.
-- uses: silver
SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY timestamp) AS fix_no
FROM (
    SELECT * FROM silver
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY mmsi, timestamp ORDER BY latitude, longitude) = 1
)
