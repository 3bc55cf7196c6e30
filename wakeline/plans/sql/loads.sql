-- The main network's reports as bronze rows, with their load_date.
SELECT * REPLACE (
    try_strptime(regexp_extract(timestamp, '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$'), '%d/%m/%Y %H:%M:%S') AS "timestamp"
)
FROM ais_reports
