-- Distinct vessels for every category and hour: of the last seven dates, and of the training hours before.
-- uses: silver
WITH hours AS (
    SELECT
        unnest(range(least(min(load_date), max(load_date) - 6), max(load_date) + 1, INTERVAL 1 HOUR)) AS hour_start,
        max(load_date) - 6 AS week_start
    FROM ais_reports
)
SELECT hour_start, ship_type_category, count(DISTINCT mmsi) AS n_vessels, hour_start < week_start AS is_training
FROM (SELECT *, unnest(['Cargo', 'Tanker', 'Passenger', 'Tug', 'Fishing', 'Other']) AS ship_type_category FROM hours)
LEFT JOIN (SELECT *, date_trunc('hour', timestamp) AS hour_start FROM silver) USING (hour_start, ship_type_category)
GROUP BY ALL
