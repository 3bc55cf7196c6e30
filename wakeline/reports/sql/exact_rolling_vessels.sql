-- The true counts that the area sketches estimate.
-- uses: copies
WITH sightings AS (
    SELECT timestamp::DATE AS report_date, floor(latitude)::INTEGER AS cell_y, floor(longitude)::INTEGER AS cell_x, mmsi
    FROM copies
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
days AS (
    SELECT report_date, cell_y, cell_x, count(*) AS n_rows, count(DISTINCT mmsi) AS vessels_day
    FROM sightings
    GROUP BY ALL
)
SELECT days.*, count(DISTINCT mmsi) AS vessels_7d
FROM days
JOIN sightings USING (cell_y, cell_x)
WHERE days.report_date - sightings.report_date BETWEEN 0 AND 6
GROUP BY ALL
