-- All speeds of each cell in order, which the percentile sketches summarise.
-- uses: silver
SELECT floor(latitude * 8)::INTEGER AS cell_y, floor(longitude * 8)::INTEGER AS cell_x, list(sog ORDER BY sog) AS speeds
FROM silver
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND sog BETWEEN 0 AND 102.2
GROUP BY ALL
