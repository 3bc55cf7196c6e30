-- uses: dim_ship_type_category, dim_ship_type, dim_vessel, dim_time
WITH children (link, value) AS (
    SELECT 'vessel_id', vessel_id FROM keyed_reports
    UNION ALL SELECT 'imo', imo::VARCHAR FROM keyed_reports
    UNION ALL SELECT 'ship_type_id', ship_type_id FROM keyed_reports
    UNION ALL SELECT 'date_id', date_id FROM keyed_reports
    UNION ALL SELECT 'ship_type_category_id', ship_type_category_id FROM dim_ship_type
),
parents (link, value) AS (
    SELECT 'vessel_id', vessel_id FROM dim_vessel
    UNION ALL SELECT 'imo', imo::VARCHAR FROM dim_vessel
    UNION ALL SELECT 'ship_type_id', ship_type_id FROM dim_ship_type
    UNION ALL SELECT 'date_id', date_id FROM dim_time
    UNION ALL SELECT 'ship_type_category_id', ship_type_category_id FROM dim_ship_type_category
),
repeated AS (SELECT link FROM parents GROUP BY link, value HAVING count(value) > 1)
SELECT
    name AS link,
    (SELECT count(*) FROM children WHERE link = name) AS n_child_rows,
    (SELECT count(*) FROM children WHERE link = name AND value IS NULL) AS n_null_keys,
    (SELECT count(value) FROM children ANTI JOIN parents USING (link, value) WHERE link = name) AS n_orphans,
    (SELECT count(*) FROM repeated WHERE link = name) AS n_repeated_keys,
    (SELECT count(*) FROM children JOIN parents USING (link, value) WHERE link = name) AS n_matches
FROM unnest(['vessel_id', 'imo', 'ship_type_id', 'date_id', 'ship_type_category_id']) AS links (name)
