-- uses: loads, delivery_dates
SELECT
    timestamp AS last_heard,
    lead(timestamp) OVER (ORDER BY timestamp) AS next_heard,
    date_diff('second', last_heard, next_heard) AS silent_seconds
FROM (SELECT DISTINCT timestamp FROM loads WHERE timestamp::DATE IN (FROM delivery_dates))
QUALIFY silent_seconds > 600
