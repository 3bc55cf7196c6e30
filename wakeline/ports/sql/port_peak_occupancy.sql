-- uses: port_calls, delivery_dates
WITH stays AS (
    SELECT port_id, report_date, mmsi, arrival, departure, greatest(arrival, report_date) AS since
    FROM port_calls
    JOIN delivery_dates ON report_date BETWEEN arrival::DATE AND departure::DATE
),
crowds AS (
    SELECT stays.*, count(*) AS n_present
    FROM stays
    JOIN stays AS other USING (port_id, report_date)
    WHERE stays.since BETWEEN other.arrival AND other.departure
    GROUP BY ALL
)
SELECT
    port_id,
    report_date,
    count(*) AS n_calls,
    count(*) FILTER (arrival::DATE = report_date) AS n_arrivals,
    max(n_present) AS peak_vessels,
    first(since ORDER BY n_present DESC, since) AS peak_time
FROM crowds
GROUP BY ALL
