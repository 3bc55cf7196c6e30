-- uses: bronze_to_silver, csv_silver
SELECT * EXCLUDE (feed), CASE WHEN count(*) OVER same_report = 2 THEN 'both' ELSE feed END AS heard_by
FROM (SELECT *, 'main' AS feed FROM bronze_to_silver UNION ALL SELECT *, 'second' FROM csv_silver)
WINDOW same_report AS (PARTITION BY timestamp, mmsi, latitude, longitude)
QUALIFY feed = min(feed) OVER same_report
