-- uses: voyages, legs
SELECT
    voyages.*,
    count(*) AS n_fixes,
    coalesce(sum(leg_nm) FILTER (is_sailed AND from_time >= departure), 0) AS sailed_nm,
    coalesce(sum(leg_seconds) FILTER (is_sailed AND from_time >= departure), 0)::BIGINT AS tracked_seconds,
    max(fixes.draught) FILTER (fixes.draught BETWEEN 0.1 AND 25.5) AS max_draught
FROM fixes
LEFT JOIN legs USING (mmsi, fix_no)
JOIN voyages ON voyages.mmsi = fixes.mmsi AND fixes.timestamp BETWEEN departure AND arrival
GROUP BY ALL
