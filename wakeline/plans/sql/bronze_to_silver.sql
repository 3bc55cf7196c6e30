-- The silver table: the least copy of each report.
-- uses: copies
SELECT * EXCLUDE (load_date, copy_no) FROM copies WHERE copy_no = 1
