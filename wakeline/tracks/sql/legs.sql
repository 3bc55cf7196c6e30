-- Each fix but a vessel's first, with the leg that ends there. `east` is the shorter way in longitude.
-- uses: fixes
SELECT
    b.*,
    a.timestamp AS from_time,
    a.latitude AS from_latitude,
    a.longitude AS from_longitude,
    a.sog AS from_sog,
    a.navigational_status AS from_status,
    CASE
        WHEN b.longitude - a.longitude > 180 THEN -360
        WHEN b.longitude - a.longitude < -180 THEN 360
        ELSE 0
    END AS unwrapping,
    b.longitude - a.longitude + unwrapping AS east,
    date_diff('second', a.timestamp, b.timestamp) AS leg_seconds,
    2 * 3440.065 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS leg_nm,
    leg_nm / (leg_seconds / 3600) AS leg_knots,
    leg_seconds <= 1800 AND leg_knots <= 60 AS is_sailed
FROM fixes AS a
JOIN fixes AS b ON b.mmsi = a.mmsi AND b.fix_no = a.fix_no + 1
