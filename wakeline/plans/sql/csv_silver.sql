-- The silver rows of the archived CSV files. Whole rows compare column by column, nulls last.
-- uses: raw_to_bronze
SELECT
    * REPLACE (
        lower(trim(navigational_status, ' ')) AS navigational_status,
        lower(trim(ship_type, ' ')) AS ship_type,
        lower(trim(cargo_type, ' ')) AS cargo_type
    ),
    try_strptime(regexp_extract(eta, '^\d\d/\d\d/\d{4} \d\d:\d\d$'), '%d/%m/%Y %H:%M') AS eta_ts
FROM raw_to_bronze AS delivered
WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timestamp, mmsi, latitude, longitude ORDER BY delivered) = 1
