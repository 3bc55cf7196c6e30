-- uses: port_calls, stop_episodes
WITH offshore AS (
    FROM stop_episodes AS stop
    WHERE NOT EXISTS (
        FROM ports
        WHERE 2 * 3440.065 * asin(sqrt(least(1,
            pow(sin(radians(ports.latitude - stop.latitude) / 2), 2)
            + cos(radians(stop.latitude)) * cos(radians(ports.latitude))
            * pow(sin(radians(ports.longitude - stop.longitude) / 2), 2)
        ))) <= radius_nm AND NOT isnan(radius_nm)
    )
),
waits AS (
    SELECT mmsi, min(arrival) AS arrival, date_diff('second', start_time, end_time) AS wait_seconds
    FROM offshore
    JOIN port_calls USING (mmsi)
    WHERE arrival BETWEEN end_time AND end_time + INTERVAL 6 HOUR
    GROUP BY mmsi, start_time, end_time
)
SELECT
    port_id,
    arrival::DATE AS report_date,
    count(*) AS n_arrivals,
    count(waited) AS n_waited,
    avg(waited) AS mean_wait_seconds,
    max(waited) AS max_wait_seconds
FROM port_calls
LEFT JOIN (SELECT mmsi, arrival, sum(wait_seconds)::BIGINT AS waited FROM waits GROUP BY ALL) USING (mmsi, arrival)
GROUP BY ALL
