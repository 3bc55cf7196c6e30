-- What each date of the silver table holds, however its files are laid out.
-- uses: first_deliveries
SELECT
    report_date,
    count(DISTINCT load_date) AS n_loads,
    count(*) AS n_rows,
    count(DISTINCT mmsi) AS n_vessels,
    min(timestamp) AS first_time,
    max(timestamp) AS last_time
FROM first_deliveries
GROUP BY ALL
