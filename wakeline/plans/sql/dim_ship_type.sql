-- uses: silver
SELECT DISTINCT
    sha256(ship_type) AS ship_type_id,
    ship_type AS ship_type_code,
    CASE WHEN ship_type IS NOT NULL THEN sha256(ship_type_category) END AS ship_type_category_id
FROM silver
