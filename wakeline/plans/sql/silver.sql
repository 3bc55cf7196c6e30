-- The silver rows with their date and category.
-- uses: bronze_to_silver, ship_categories
SELECT report.*, timestamp::DATE AS report_date, type_code, ship_type_category
FROM bronze_to_silver AS report
JOIN ship_categories ON report.ship_type IS NOT DISTINCT FROM ship_categories.ship_type
