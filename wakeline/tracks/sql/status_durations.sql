-- uses: legs
SELECT
    mmsi,
    midnight AS report_date,
    from_status AS navigational_status,
    sum(date_diff('second', greatest(from_time, midnight), least(timestamp, midnight + 1)))::BIGINT AS status_seconds
FROM (SELECT *, unnest(list_distinct([from_time::DATE, report_date])) AS midnight FROM legs WHERE leg_seconds <= 1800)
GROUP BY mmsi, midnight, from_status
HAVING status_seconds > 0
