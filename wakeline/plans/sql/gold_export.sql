-- uses: dim_ship_type_category, dim_ship_type, dim_vessel, dim_time
WITH fact AS (
    SELECT 0 AS movement_id, timestamp, imo, sog, cog, rot, heading, latitude, longitude, draught, destination
    FROM silver
),
tallies AS (
    SELECT 'dim_ship_type_category' AS table_name, to_json(tally) AS tally
    FROM (SELECT count(COLUMNS(*)), count(*) AS n_rows FROM dim_ship_type_category) AS tally
    UNION ALL SELECT 'dim_ship_type', to_json(tally)
    FROM (SELECT count(COLUMNS(*)), count(*) AS n_rows FROM dim_ship_type) AS tally
    UNION ALL SELECT 'dim_vessel', to_json(tally)
    FROM (SELECT count(COLUMNS(*)), count(*) AS n_rows FROM dim_vessel) AS tally
    UNION ALL SELECT 'dim_time', to_json(tally)
    FROM (SELECT count(COLUMNS(*)), count(*) AS n_rows FROM dim_time) AS tally
    UNION ALL SELECT 'fact_ship_movements', to_json(tally)
    FROM (SELECT count(COLUMNS(*)), count(*) AS n_rows FROM fact) AS tally
)
SELECT
    table_name,
    column_name,
    list_position(json_keys(tally), column_name) AS column_no,
    (tally ->> 'n_rows')::BIGINT AS n_rows,
    (tally ->> column_name)::BIGINT AS n_filled
FROM (SELECT *, unnest(json_keys(tally)) AS column_name FROM tallies)
WHERE column_name <> 'n_rows'
