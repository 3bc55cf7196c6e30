-- uses: legs
SELECT
    a.mmsi,
    a.timestamp,
    a.latitude,
    a.longitude,
    a.leg_knots AS knots_in,
    b.leg_knots AS knots_out,
    2 * 3440.065 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.from_latitude) / 2), 2)
        + cos(radians(a.from_latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.from_longitude) / 2), 2)
    ))) / ((a.leg_seconds + b.leg_seconds) / 3600) AS knots_direct
FROM legs AS a
JOIN legs AS b ON b.mmsi = a.mmsi AND b.fix_no = a.fix_no + 1
WHERE knots_in > 60 AND knots_out > 60 AND knots_direct <= 60
