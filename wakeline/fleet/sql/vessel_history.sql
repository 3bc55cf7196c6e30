-- uses: silver
WITH described AS (
    SELECT mmsi, timestamp, min(struct_pack(imo, callsign, name, type_of_mobile, length, width)) AS details
    FROM silver
    WHERE name IS NOT NULL
    GROUP BY ALL
),
changes AS (
    FROM described QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY mmsi ORDER BY timestamp)
)
SELECT
    mmsi,
    row_number() OVER history AS version_no,
    details.*,
    timestamp AS valid_from,
    lead(timestamp) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY mmsi ORDER BY timestamp)
