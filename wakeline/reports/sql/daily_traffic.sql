-- uses: keyed_reports
SELECT
    strftime(report_date, '%Y-%m-%d') AS "date",
    ship_type_category,
    count(*) AS n_reports,
    count(DISTINCT vessel_id) AS n_vessels,
    max(sog) AS max_sog
FROM keyed_reports
GROUP BY ALL
