-- uses: legs
SELECT
    mmsi,
    fixes.report_date,
    count(*) AS n_fixes,
    count(*) FILTER (leg_seconds > 1800) AS n_gaps,
    count(*) FILTER (leg_seconds <= 1800 AND leg_knots > 60) AS n_jumps,
    coalesce(sum(leg_nm) FILTER (is_sailed), 0) AS distance_nm,
    coalesce(sum(leg_seconds) FILTER (is_sailed), 0)::BIGINT AS tracked_seconds
FROM fixes
LEFT JOIN legs USING (mmsi, timestamp)
GROUP BY ALL
