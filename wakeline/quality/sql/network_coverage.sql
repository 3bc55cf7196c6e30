-- uses: loads, csv_bronze
WITH vessel_hours AS (
    SELECT
        floor(latitude * 4)::INTEGER AS cell_y,
        floor(longitude * 4)::INTEGER AS cell_x,
        list(DISTINCT network) AS networks
    FROM (SELECT *, 'main' AS network FROM loads UNION ALL BY NAME SELECT *, 'second' AS network FROM csv_bronze)
    WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY cell_y, cell_x, mmsi, date_trunc('hour', timestamp)
)
SELECT
    cell_y,
    cell_x,
    count(*) FILTER ('main' IN networks) AS n_main,
    count(*) FILTER ('second' IN networks) AS n_second,
    count(*) FILTER (len(networks) = 2) AS n_both,
    CASE WHEN n_both >= 7 THEN (n_main + 1) * (n_second + 1) / (n_both + 1) - 1 END AS est_vessel_hours,
    n_main / est_vessel_hours AS main_coverage,
    (n_both + 1.9208 - 1.96 * sqrt(n_both * (n_second - n_both) / greatest(n_second, 1) + 0.9604))
        / (n_second + 3.8416) AS coverage_low,
    (n_both + 1.9208 + 1.96 * sqrt(n_both * (n_second - n_both) / greatest(n_second, 1) + 0.9604))
        / (n_second + 3.8416) AS coverage_high
FROM vessel_hours
GROUP BY cell_y, cell_x
