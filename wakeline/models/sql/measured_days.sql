-- The vessel-days that have a speed to score.
-- uses: fixes
SELECT mmsi, report_date, count(*) AS n_fixes FROM fixes WHERE sog BETWEEN 0 AND 102.2 GROUP BY ALL
