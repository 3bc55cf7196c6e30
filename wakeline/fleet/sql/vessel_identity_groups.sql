-- uses: hull_numbers
WITH RECURSIVE claims AS (SELECT DISTINCT mmsi, imo FROM silver JOIN hull_numbers USING (imo) WHERE well_formed),
reach (mmsi, reached) AS (
    SELECT mmsi, mmsi FROM silver
    UNION
    SELECT reach.mmsi, b.mmsi FROM reach JOIN claims AS a ON a.mmsi = reached JOIN claims AS b USING (imo)
)
SELECT reach.mmsi, min(reached) AS group_id, count(DISTINCT reached) AS n_mmsi, count(DISTINCT imo) AS n_imo
FROM reach
LEFT JOIN claims ON claims.mmsi = reached
GROUP BY ALL
