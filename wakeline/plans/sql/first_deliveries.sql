-- Each report with the first load that delivered it.
-- uses: copies
SELECT timestamp, mmsi, latitude, longitude, timestamp::DATE AS report_date, min(load_date) AS load_date
FROM copies
GROUP BY ALL
