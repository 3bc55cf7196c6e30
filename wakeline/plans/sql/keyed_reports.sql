-- The silver rows with the keys of the gold model.
-- uses: silver
SELECT
    *,
    sha256(concat_ws('-', mmsi, imo, name)) AS vessel_id,
    sha256(ship_type) AS ship_type_id,
    strftime(timestamp, '%Y%m%d%H%M%S') AS date_id
FROM silver
