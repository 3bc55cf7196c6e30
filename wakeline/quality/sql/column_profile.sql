WITH integers AS (
    FROM (SELECT load_date, mmsi, imo FROM ais_reports)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
),
doubles AS (
    FROM (
        SELECT load_date, latitude, longitude, rot, sog, cog, heading, width, length, draught, COLUMNS('^size_')
        FROM ais_reports
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
),
texts AS (
    FROM (
        SELECT load_date, timestamp, navigational_status, callsign, name, destination, eta, COLUMNS('type')
        FROM ais_reports
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
),
cells AS (
    SELECT load_date, column_name, value::VARCHAR AS value, value::DOUBLE AS number, NULL AS n_letters FROM integers
    UNION ALL SELECT load_date, column_name, (value + 0.0)::VARCHAR, nullif(value, 'NaN'::DOUBLE), NULL FROM doubles
    UNION ALL SELECT load_date, column_name, value, NULL, length(value) FROM texts
)
SELECT
    load_date,
    column_name,
    count(*) AS n_rows,
    count(*) - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct,
    min(number) AS min_number,
    max(number) AS max_number,
    max(n_letters)::INTEGER AS max_length
FROM cells
GROUP BY ALL
