-- uses: fixes
WITH in_port AS (
    SELECT
        mmsi,
        timestamp,
        fix_no,
        port_id,
        2 * 3440.065 * asin(sqrt(least(1,
            pow(sin(radians(ports.latitude - fixes.latitude) / 2), 2)
            + cos(radians(fixes.latitude)) * cos(radians(ports.latitude))
            * pow(sin(radians(ports.longitude - fixes.longitude) / 2), 2)
        ))) AS port_nm
    FROM fixes
    JOIN ports ON fixes.latitude BETWEEN ports.latitude - radius_nm / 60 AND ports.latitude + radius_nm / 60
    WHERE port_nm <= radius_nm
    QUALIFY row_number() OVER (PARTITION BY mmsi, fix_no ORDER BY port_nm, port_id) = 1
),
track_ends AS (SELECT mmsi, max(fix_no) AS last_fix_no FROM fixes GROUP BY mmsi)
SELECT
    mmsi,
    min(timestamp) AS arrival,
    max(timestamp) AS departure,
    port_id,
    count(*) AS n_fixes,
    bool_or(fix_no = last_fix_no) AS is_open
FROM (SELECT *, fix_no - row_number() OVER (PARTITION BY mmsi, port_id ORDER BY fix_no) AS run_no FROM in_port)
JOIN track_ends USING (mmsi)
GROUP BY mmsi, port_id, run_no
HAVING departure - arrival >= INTERVAL 15 MINUTE
