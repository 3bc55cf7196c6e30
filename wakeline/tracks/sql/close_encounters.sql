-- uses: fixes
WITH moving AS (SELECT mmsi, timestamp, latitude, longitude FROM fixes WHERE sog BETWEEN 2 AND 102.2),
simultaneous AS (
    SELECT
        a.mmsi AS mmsi_a,
        b.mmsi AS mmsi_b,
        a.timestamp,
        2 * 3440.065 * asin(sqrt(least(1,
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))) AS apart_nm
    FROM (SELECT *, floor(epoch(timestamp) / 60) + unnest([-1, 0, 1]) AS near_minute FROM moving) AS a
    JOIN moving AS b ON floor(epoch(b.timestamp) / 60) = near_minute
    WHERE a.mmsi < b.mmsi AND abs(date_diff('second', a.timestamp, b.timestamp)) <= 60
)
SELECT
    mmsi_a,
    mmsi_b,
    timestamp::DATE AS report_date,
    count(*) AS n_contacts,
    min(timestamp) AS first_time,
    max(timestamp) AS last_time,
    min(apart_nm) AS closest_nm
FROM simultaneous
WHERE apart_nm <= 0.2
GROUP BY ALL
