-- uses: fixes, zoned_positions
WITH marked AS (
    SELECT
        zone_id,
        mmsi,
        timestamp,
        fix_no = lag(fix_no) OVER stay + 1 AND timestamp - lag(timestamp) OVER stay <= INTERVAL 30 MINUTE AS goes_on
    FROM fixes
    JOIN zoned_positions USING (latitude, longitude)
    WINDOW stay AS (PARTITION BY zone_id, mmsi ORDER BY timestamp)
)
SELECT zone_id, mmsi, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS n_fixes
FROM (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY zone_id, mmsi ORDER BY timestamp) AS visit_no
    FROM marked
)
GROUP BY zone_id, mmsi, visit_no
