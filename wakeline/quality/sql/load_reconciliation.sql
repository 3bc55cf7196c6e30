-- uses: loads
WITH fates AS (
    SELECT
        load_date,
        load_date - timestamp::DATE AS days_late,
        CASE
            WHEN timestamp IS NULL THEN 'bad_time'
            WHEN mmsi IS NULL THEN 'no_mmsi'
            WHEN rank() OVER deliveries > 1 THEN 'redelivered'
            WHEN row_number() OVER deliveries > 1 THEN 'repeated'
            ELSE 'kept'
        END AS fate
    FROM loads
    WINDOW deliveries AS (PARTITION BY timestamp, mmsi, latitude, longitude ORDER BY load_date)
)
SELECT
    load_date,
    count(*) AS n_raw,
    count(*) FILTER (fate = 'bad_time') AS n_bad_time,
    count(*) FILTER (fate = 'no_mmsi') AS n_no_mmsi,
    count(*) FILTER (fate = 'redelivered') AS n_redelivered,
    count(*) FILTER (fate = 'repeated') AS n_repeated,
    count(*) FILTER (fate = 'kept') AS n_kept,
    count(*) FILTER (fate = 'kept' AND days_late > 0) AS n_late,
    coalesce(max(days_late) FILTER (fate = 'kept' AND days_late > 0), 0)::INTEGER AS max_days_late
FROM fates
GROUP BY ALL
