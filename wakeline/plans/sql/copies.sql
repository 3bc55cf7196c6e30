-- Every identified row, cleaned, with its rank among the copies of its report as they were delivered.
-- Whole rows compare column by column, nulls last.
-- uses: loads
SELECT
    * EXCLUDE (load_date) REPLACE (
        lower(trim(navigational_status, ' ')) AS navigational_status,
        lower(trim(ship_type, ' ')) AS ship_type,
        lower(trim(cargo_type, ' ')) AS cargo_type
    ),
    try_strptime(regexp_extract(eta, '^\d\d/\d\d/\d{4} \d\d:\d\d$'), '%d/%m/%Y %H:%M') AS eta_ts,
    load_date,
    row_number() OVER (PARTITION BY timestamp, mmsi, latitude, longitude ORDER BY delivered) AS copy_no
FROM loads AS delivered
WHERE mmsi IS NOT NULL AND timestamp IS NOT NULL
