-- The fixes of fishing vessels, with what their status says.
-- uses: fixes
SELECT
    mmsi,
    timestamp,
    CASE
        WHEN navigational_status = 'engaged in fishing' THEN true
        WHEN navigational_status IN ('under way using engine', 'moored', 'at anchor') THEN false
    END AS is_fishing,
    mmsi % 5 = 0 AS held_out
FROM fixes
WHERE type_code = 30
