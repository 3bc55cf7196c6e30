-- uses: hull_numbers
SELECT
    imo,
    well_formed,
    imo IN (SELECT imo FROM vessel_register) AS registered,
    count(DISTINCT mmsi) AS n_mmsi,
    count(*) AS n_reports,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM silver
JOIN hull_numbers USING (imo)
GROUP BY imo, well_formed
HAVING NOT well_formed OR NOT registered OR n_mmsi > 1
