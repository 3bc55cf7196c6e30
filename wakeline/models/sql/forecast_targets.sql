-- Each moving fix with the vessel's first fix 15 to 30 minutes later.
-- uses: fixes
SELECT mmsi, fixes.timestamp, min(later.timestamp) AS target_time, mmsi % 5 = 0 AS held_out
FROM fixes
JOIN fixes AS later USING (mmsi)
WHERE fixes.sog BETWEEN 2 AND 102.2
    AND fixes.cog BETWEEN 0 AND 359.9
    AND date_diff('second', fixes.timestamp, later.timestamp) BETWEEN 900 AND 1800
GROUP BY mmsi, fixes.timestamp
