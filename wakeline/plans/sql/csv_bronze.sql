-- Each data line as a bronze row, with its file and line number.
-- uses: csv_feed
SELECT * REPLACE (
    try_strptime(regexp_extract(timestamp, '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$'), '%d/%m/%Y %H:%M:%S') AS "timestamp"
)
FROM csv_feed
