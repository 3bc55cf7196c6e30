-- uses: silver
SELECT
    ship_type_category,
    CASE WHEN length BETWEEN 1 AND 500 THEN (floor(length / 50) * 50)::INTEGER END AS length_class,
    count(*) AS n_reports,
    count(DISTINCT mmsi) AS n_vessels,
    avg(sog) AS mean_sog,
    stddev_samp(sog) AS stddev_sog,
    quantile_cont(sog, 0.5) AS median_sog,
    quantile_cont(sog, 0.95) AS p95_sog
FROM silver
WHERE sog BETWEEN 0.5 AND 102.2
GROUP BY ALL
