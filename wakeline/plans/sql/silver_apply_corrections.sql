-- uses: silver
WITH latest AS (
    SELECT * FROM report_corrections
    WHERE correction_kind IN ('retract', 'amend')
    QUALIFY row_number() OVER (
        PARTITION BY timestamp, mmsi, latitude, longitude ORDER BY issued_at DESC, correction_id DESC
    ) = 1
)
SELECT
    silver.timestamp,
    silver.mmsi,
    silver.latitude,
    silver.longitude,
    coalesce(latest.draught, silver.draught) AS draught,
    coalesce(latest.destination, silver.destination) AS destination,
    correction_id
FROM silver
LEFT JOIN latest
    ON latest.timestamp = strftime(silver.timestamp, '%d/%m/%Y %H:%M:%S')
    AND latest.mmsi = silver.mmsi
    AND latest.latitude IS NOT DISTINCT FROM silver.latitude
    AND latest.longitude IS NOT DISTINCT FROM silver.longitude
WHERE correction_kind IS DISTINCT FROM 'retract'
