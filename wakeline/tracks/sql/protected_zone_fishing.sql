-- uses: legs, zoned_positions
SELECT
    zone_id,
    fixes.mmsi,
    fixes.report_date,
    sum(leg_seconds)::BIGINT AS effort_seconds,
    coalesce(sum(leg_seconds) FILTER (from_status = 'engaged in fishing'), 0)::BIGINT AS declared_seconds
FROM fixes
JOIN zoned_positions USING (latitude, longitude)
JOIN sea_zones USING (zone_id)
JOIN legs ON legs.mmsi = fixes.mmsi AND from_time = fixes.timestamp
WHERE zone_kind = 'protected' AND fixes.type_code = 30 AND from_sog BETWEEN 1 AND 5 AND leg_seconds <= 1800
GROUP BY ALL
