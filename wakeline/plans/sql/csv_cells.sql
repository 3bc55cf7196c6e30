-- The data lines of the archived CSV files, each split into its cells. Empty cells are null.
SELECT
    file_name,
    line_no,
    line_text,
    [
        nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '')
        FOR cell IN regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1)
    ] AS cells
FROM ais_csv_lines
WHERE line_no <> 1 AND regexp_matches(line_text, '[^\x00-\x20]')
