-- uses: fixes
SELECT
    mmsi,
    timestamp,
    latitude,
    longitude,
    draught,
    lag(timestamp) OVER track AS previous_time,
    lag(draught) OVER track AS previous_draught,
    if(draught > previous_draught, 'loaded', 'unloaded') AS change_kind
FROM fixes
WHERE draught BETWEEN 0.1 AND 25.5
WINDOW track AS (PARTITION BY mmsi ORDER BY timestamp)
QUALIFY abs(draught - previous_draught) > 0.45
