SELECT load_date, mmsi, (sum(count(*)) OVER (PARTITION BY load_date))::BIGINT AS load_rows, count(*) AS est_rows
FROM ais_reports
WHERE mmsi IS NOT NULL
GROUP BY load_date, mmsi
QUALIFY est_rows >= 0.002 * load_rows
