-- uses: legs
SELECT mmsi, timestamp, fixes.latitude, fixes.longitude, leg_seconds, leg_nm, leg_knots
FROM fixes
LEFT JOIN legs USING (mmsi, timestamp)
