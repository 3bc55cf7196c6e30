-- uses: silver
WITH vessel_hours AS (
    SELECT DISTINCT mmsi, report_date, (isodow(timestamp) - 1) * 24 + hour(timestamp) AS week_hour, ship_type_category
    FROM silver
)
SELECT
    (week_hour // 24 + 1)::INTEGER AS weekday,
    (week_hour % 24)::INTEGER AS "hour",
    count(*) FILTER (ship_type_category = 'Cargo') AS n_cargo,
    count(*) FILTER (ship_type_category = 'Tanker') AS n_tanker,
    count(*) FILTER (ship_type_category = 'Passenger') AS n_passenger,
    count(*) FILTER (ship_type_category = 'Tug') AS n_tug,
    count(*) FILTER (ship_type_category = 'Fishing') AS n_fishing,
    count(*) FILTER (ship_type_category = 'Other') AS n_other
FROM range(168) AS week_hours (week_hour)
LEFT JOIN vessel_hours USING (week_hour)
GROUP BY week_hour
