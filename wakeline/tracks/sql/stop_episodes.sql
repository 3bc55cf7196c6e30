-- uses: fixes
WITH marked AS (
    SELECT *, lag(sog) OVER track < 0.5 AND timestamp - lag(timestamp) OVER track <= INTERVAL 30 MINUTE AS goes_on
    FROM fixes
    WHERE sog BETWEEN 0 AND 102.2
    WINDOW track AS (PARTITION BY mmsi ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY mmsi ORDER BY timestamp) AS stop_no
    FROM marked
    WHERE sog < 0.5
),
stops AS (
    SELECT
        mmsi,
        min(timestamp) AS start_time,
        max(timestamp) AS end_time,
        count(*) AS n_fixes,
        arg_min(latitude, timestamp) AS latitude,
        arg_min(longitude, timestamp) AS longitude
    FROM numbered
    GROUP BY mmsi, stop_no
    HAVING end_time - start_time >= INTERVAL 30 MINUTE
)
SELECT *
FROM stops
LEFT JOIN LATERAL (
    SELECT
        port_id,
        2 * 3440.065 * asin(sqrt(least(1,
            pow(sin(radians(ports.latitude - stops.latitude) / 2), 2)
            + cos(radians(stops.latitude)) * cos(radians(ports.latitude))
            * pow(sin(radians(ports.longitude - stops.longitude) / 2), 2)
        ))) AS port_nm
    FROM ports
    ORDER BY port_nm, port_id
    LIMIT 1
) ON true
