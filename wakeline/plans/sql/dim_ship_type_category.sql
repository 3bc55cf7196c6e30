-- uses: silver
SELECT DISTINCT sha256(ship_type_category) AS ship_type_category_id, ship_type_category FROM silver
