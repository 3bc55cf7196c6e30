-- Each two consecutive calls of a vessel at different ports.
-- uses: port_calls
SELECT
    mmsi,
    departure,
    lead(port_calls.arrival) OVER calls AS arrival,
    port_id AS from_port_id,
    lead(port_id) OVER calls AS to_port_id
FROM port_calls
WINDOW calls AS (PARTITION BY mmsi ORDER BY departure)
QUALIFY from_port_id <> to_port_id
