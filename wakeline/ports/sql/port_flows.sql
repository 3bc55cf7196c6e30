-- uses: voyages
SELECT
    from_port_id,
    to_port_id,
    count(*) AS n_voyages,
    count(DISTINCT mmsi) AS n_vessels,
    median(date_diff('second', departure, arrival)) AS median_seconds,
    n_voyages / sum(n_voyages) OVER (PARTITION BY from_port_id) AS share_of_origin
FROM voyages
GROUP BY from_port_id, to_port_id
