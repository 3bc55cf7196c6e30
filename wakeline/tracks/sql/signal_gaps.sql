-- uses: legs
SELECT
    mmsi,
    from_time AS gap_start,
    timestamp AS gap_end,
    from_latitude AS latitude,
    from_longitude AS longitude,
    leg_nm AS distance_nm,
    EXISTS (
        FROM fixes AS other
        WHERE other.mmsi <> legs.mmsi
            AND floor(other.latitude) = floor(from_latitude)
            AND floor(other.longitude) = floor(from_longitude)
            AND other.timestamp > from_time
            AND other.timestamp < legs.timestamp
    ) AS others_heard
FROM legs
WHERE leg_seconds > 1800 AND from_sog BETWEEN 2 AND 102.2
