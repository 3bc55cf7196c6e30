-- uses: csv_bronze
SELECT
    file_name,
    line_no,
    CASE
        WHEN len(cells) <> 26 THEN 'cell_count'
        WHEN timestamp IS NULL THEN 'bad_timestamp'
        WHEN cells[3] IS NULL THEN 'missing_mmsi'
        ELSE 'bad_number'
    END AS reason,
    CASE
        WHEN len(cells) <> 26 THEN NULL
        WHEN timestamp IS NULL THEN 'timestamp'
        WHEN mmsi IS NULL THEN 'mmsi'
        WHEN cells[4] IS NOT NULL AND latitude IS NULL THEN 'latitude'
        WHEN cells[5] IS NOT NULL AND longitude IS NULL THEN 'longitude'
        WHEN cells[7] IS NOT NULL AND rot IS NULL THEN 'rot'
        WHEN cells[8] IS NOT NULL AND sog IS NULL THEN 'sog'
        WHEN cells[9] IS NOT NULL AND cog IS NULL THEN 'cog'
        WHEN cells[10] IS NOT NULL AND heading IS NULL THEN 'heading'
        WHEN cells[11] IS NOT NULL AND imo IS NULL THEN 'imo'
        WHEN cells[16] IS NOT NULL AND width IS NULL THEN 'width'
        WHEN cells[17] IS NOT NULL AND length IS NULL THEN 'length'
        WHEN cells[19] IS NOT NULL AND draught IS NULL THEN 'draught'
        WHEN cells[23] IS NOT NULL AND size_a IS NULL THEN 'size_a'
        WHEN cells[24] IS NOT NULL AND size_b IS NULL THEN 'size_b'
        WHEN cells[25] IS NOT NULL AND size_c IS NULL THEN 'size_c'
        WHEN cells[26] IS NOT NULL AND size_d IS NULL THEN 'size_d'
    END AS column_name,
    line_text
FROM csv_cells
JOIN csv_bronze USING (file_name, line_no)
WHERE reason = 'cell_count' OR column_name IS NOT NULL
