-- uses: dim_ship_type_category, dim_ship_type, dim_vessel, dim_time
SELECT table_name, member_id, count(*) AS n_rows
FROM (
    SELECT 'dim_ship_type_category' AS table_name, ship_type_category_id AS member_id FROM dim_ship_type_category
    UNION ALL SELECT 'dim_ship_type', ship_type_id FROM dim_ship_type
    UNION ALL SELECT 'dim_vessel', vessel_id FROM dim_vessel
    UNION ALL SELECT 'dim_time', date_id FROM dim_time
)
GROUP BY ALL
