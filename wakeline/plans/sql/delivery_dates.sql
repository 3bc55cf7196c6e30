-- Every date from the first load to the last.
SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS report_date
FROM ais_reports
