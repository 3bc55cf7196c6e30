-- uses: port_calls
SELECT
    mmsi,
    arrival,
    port_id,
    timestamp AS declared_at,
    eta_ts,
    date_diff('second', eta_ts, arrival) AS error_seconds,
    error_seconds BETWEEN -1800 AND 1800 AS on_time
FROM port_calls
JOIN fixes USING (mmsi)
WHERE eta_ts IS NOT NULL AND date_diff('second', timestamp, arrival) BETWEEN 1800 AND 86400
QUALIFY row_number() OVER (PARTITION BY mmsi, arrival ORDER BY timestamp DESC) = 1
