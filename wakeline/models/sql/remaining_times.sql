-- The fixes inside voyages of at most a day, with the time that remained.
-- uses: voyages
SELECT
    mmsi,
    timestamp,
    to_port_id,
    date_diff('second', timestamp, arrival) AS remaining_seconds,
    mmsi % 5 = 0 AS held_out
FROM voyages
JOIN fixes USING (mmsi)
WHERE date_diff('second', departure, arrival) <= 86400 AND departure < timestamp AND timestamp < arrival
