-- The traits by which vessel-days are clustered.
-- uses: fixes
SELECT mmsi, report_date, avg(sog) AS mean_sog, stddev_pop(sog) AS stddev_sog, avg((sog < 0.5)::INTEGER) AS still_share
FROM fixes
WHERE sog BETWEEN 0 AND 102.2
GROUP BY ALL
HAVING count(*) >= 10
