-- uses: silver
WITH declared AS (
    SELECT
        date_trunc('week', report_date)::DATE AS week_start,
        ship_type_category,
        lower(trim(destination, ' @')) AS destination,
        count(DISTINCT mmsi) AS n_vessels,
        count(*) AS n_reports
    FROM silver
    GROUP BY 1, 2, 3
)
SELECT week_start, ship_type_category, (row_number() OVER ranking)::INTEGER AS place, destination, n_vessels, n_reports
FROM declared
WHERE destination NOT IN ('', 'unknown')
WINDOW ranking AS (PARTITION BY week_start, ship_type_category ORDER BY n_vessels DESC, n_reports DESC, destination)
QUALIFY place <= 10
