-- The cells of each data line bound to the feed's columns.
-- uses: csv_cells
SELECT
    file_name,
    line_no,
    cells[1] AS "timestamp",
    cells[2] AS type_of_mobile,
    try_cast(regexp_extract(cells[3], '^[+-]?\d+$') AS BIGINT) AS mmsi,
    try_cast(cells[4] AS DOUBLE) AS latitude,
    try_cast(cells[5] AS DOUBLE) AS longitude,
    cells[6] AS navigational_status,
    try_cast(cells[7] AS DOUBLE) AS rot,
    try_cast(cells[8] AS DOUBLE) AS sog,
    try_cast(cells[9] AS DOUBLE) AS cog,
    try_cast(cells[10] AS DOUBLE) AS heading,
    try_cast(regexp_extract(cells[11], '^[+-]?\d+$') AS BIGINT) AS imo,
    cells[12] AS callsign,
    cells[13] AS name,
    cells[14] AS ship_type,
    cells[15] AS cargo_type,
    try_cast(cells[16] AS DOUBLE) AS width,
    try_cast(cells[17] AS DOUBLE) AS length,
    cells[18] AS position_fixing_device_type,
    try_cast(cells[19] AS DOUBLE) AS draught,
    cells[20] AS destination,
    cells[21] AS eta,
    cells[22] AS data_source_type,
    try_cast(cells[23] AS DOUBLE) AS size_a,
    try_cast(cells[24] AS DOUBLE) AS size_b,
    try_cast(cells[25] AS DOUBLE) AS size_c,
    try_cast(cells[26] AS DOUBLE) AS size_d
FROM csv_cells
