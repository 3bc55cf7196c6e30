-- uses: keyed_reports
SELECT DISTINCT
    timestamp AS base_date_time,
    date_id,
    year(timestamp)::INTEGER AS "year",
    month(timestamp)::INTEGER AS "month",
    day(timestamp)::INTEGER AS "day",
    hour(timestamp)::INTEGER AS "hour",
    minute(timestamp)::INTEGER AS "minute",
    second(timestamp)::INTEGER AS "second",
    strftime(timestamp, '%Y-%m-%d') AS "date",
    strftime(timestamp, '%H:%M:%S') AS "time"
FROM keyed_reports
