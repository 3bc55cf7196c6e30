-- uses: silver
SELECT
    grouping(report_date, ship_type_category, type_of_mobile)::INTEGER AS total_level,
    report_date,
    ship_type_category,
    type_of_mobile,
    count(*) AS n_reports,
    count(DISTINCT mmsi) AS n_vessels,
    avg(sog) FILTER (sog BETWEEN 0 AND 102.2) AS mean_sog
FROM silver
GROUP BY CUBE (report_date, ship_type_category, type_of_mobile)
HAVING n_reports > 0
