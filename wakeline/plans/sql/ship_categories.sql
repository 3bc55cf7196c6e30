-- The category of each cleaned ship type, null included.
-- uses: copies
SELECT
    ship_type,
    try_cast(regexp_extract(ship_type, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) AS type_code,
    CASE
        WHEN type_code BETWEEN 70 AND 79 THEN 'Cargo'
        WHEN type_code BETWEEN 80 AND 89 THEN 'Tanker'
        WHEN type_code BETWEEN 60 AND 69 THEN 'Passenger'
        WHEN type_code = 52 THEN 'Tug'
        WHEN type_code = 30 THEN 'Fishing'
        ELSE 'Other'
    END AS ship_type_category
FROM (SELECT DISTINCT ship_type FROM copies)
