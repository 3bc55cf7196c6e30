-- The hours that the traffic forecast is for.
-- uses: hourly_vessels
SELECT * EXCLUDE (is_training) FROM hourly_vessels WHERE NOT is_training
