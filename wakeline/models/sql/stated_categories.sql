-- Each vessel with the category that it states most often by code.
-- uses: silver
WITH votes AS (
    SELECT mmsi, CASE WHEN type_code BETWEEN 1 AND 99 THEN ship_type_category END AS category, count(*) AS n_votes
    FROM silver
    GROUP BY ALL
)
SELECT mmsi, any_value(category ORDER BY n_votes DESC, category) AS known_category, mmsi % 5 = 0 AS held_out
FROM votes
GROUP BY mmsi
