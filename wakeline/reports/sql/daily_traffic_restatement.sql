-- uses: first_deliveries
SELECT
    report_date,
    revisions.load_date,
    count(DISTINCT known.load_date)::INTEGER AS revision,
    count(*) FILTER (known.load_date = revisions.load_date) AS n_added,
    count(*) AS n_reports,
    count(DISTINCT mmsi) AS n_vessels
FROM (SELECT DISTINCT report_date, load_date FROM first_deliveries) AS revisions
JOIN first_deliveries AS known USING (report_date)
WHERE known.load_date <= revisions.load_date
GROUP BY ALL
