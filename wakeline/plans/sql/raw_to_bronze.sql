-- The bronze table of the archived CSV files.
-- uses: csv_bronze
SELECT * EXCLUDE (file_name, line_no) FROM csv_bronze
