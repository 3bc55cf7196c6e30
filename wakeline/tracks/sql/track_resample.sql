-- uses: legs
WITH between_fixes AS (
    SELECT
        mmsi,
        tick,
        date_diff('second', from_time, tick) / leg_seconds AS part,
        from_latitude + (latitude - from_latitude) * part AS latitude,
        from_longitude + east * part AS unwrapped
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 10 MINUTE, from_time), timestamp, INTERVAL 10 MINUTE)) AS tick
        FROM legs
        WHERE is_sailed
    )
    WHERE tick > from_time
)
SELECT mmsi, timestamp AS tick, latitude, longitude, false AS interpolated FROM fixes WHERE epoch(timestamp) % 600 = 0
UNION ALL
SELECT mmsi, tick, latitude, if(abs(unwrapped) > 180, unwrapped - 360 * sign(unwrapped), unwrapped), true
FROM between_fixes
