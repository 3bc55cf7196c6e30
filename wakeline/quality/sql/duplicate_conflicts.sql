-- uses: loads
WITH variants AS (
    SELECT * EXCLUDE (load_date), count(*) AS n_copies
    FROM loads
    WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
conflicting AS (
    SELECT timestamp, mmsi, latitude, longitude, n_copies, to_json(variants) AS variant
    FROM variants
    QUALIFY count(*) OVER (PARTITION BY timestamp, mmsi, latitude, longitude) > 1
),
per_column AS (
    SELECT
        timestamp,
        mmsi,
        latitude,
        longitude,
        column_name,
        list_position(json_keys(variant), column_name) AS column_no,
        sum(n_copies)::BIGINT AS n_copies,
        count(*) AS n_variants,
        count(DISTINCT [variant ->> column_name]) AS n_values
    FROM (SELECT *, unnest(json_keys(variant)) AS column_name FROM conflicting)
    WHERE column_name NOT IN ('n_copies', 'latitude', 'longitude')
    GROUP BY ALL
)
SELECT
    timestamp,
    mmsi,
    latitude,
    longitude,
    n_copies,
    n_variants,
    string_agg(column_name, ',' ORDER BY column_no) AS differing_columns
FROM per_column
WHERE n_values > 1
GROUP BY ALL
