-- uses: silver, delivery_dates
WITH counts AS (
    SELECT report_date, ship_type_category, count(DISTINCT mmsi) AS n_vessels
    FROM (
        SELECT report_date, unnest(['Cargo', 'Tanker', 'Passenger', 'Tug', 'Fishing', 'Other']) AS ship_type_category
        FROM delivery_dates
    )
    LEFT JOIN silver USING (report_date, ship_type_category)
    GROUP BY ALL
)
SELECT
    *,
    avg(n_vessels) OVER (by_date ROWS 6 PRECEDING) AS mean_7d,
    n_vessels / nullif(lag(n_vessels, 7) OVER by_date, 0) - 1 AS week_change
FROM counts
WINDOW by_date AS (PARTITION BY ship_type_category ORDER BY report_date)
