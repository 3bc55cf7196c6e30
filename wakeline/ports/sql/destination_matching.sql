-- DuckDB's levenshtein counts bytes, so each pair's letters are first mapped to single bytes.
-- uses: silver
WITH declared AS (
    SELECT destination, count(*) AS n_reports, lower(trim(string_split(destination, '>')[-1], ' @')) AS wanted
    FROM silver
    WHERE destination IS NOT NULL
    GROUP BY destination
),
spelled AS (
    SELECT destination, port_id, string_split(wanted, '') AS a, string_split(lower(port_name), '') AS b
    FROM declared
    JOIN ports ON abs(length(wanted) - length(port_name)) <= 2 AND wanted <> ''
),
matches AS (
    SELECT destination, 'code' AS match_kind, port_id, 0 AS edits
    FROM declared
    JOIN ports ON replace(wanted, ' ', '') = lower(port_code) AND wanted <> ''
    UNION ALL
    SELECT destination, 'name', port_id, levenshtein(
        array_to_string([chr(list_position(list_distinct(a || b), letter)) FOR letter IN a], ''),
        array_to_string([chr(list_position(list_distinct(a || b), letter)) FOR letter IN b], '')
    )::INTEGER
    FROM spelled
)
SELECT destination, n_reports, coalesce(matched.match_kind, 'none') AS match_kind, port_id, edits
FROM declared
LEFT JOIN (FROM matches WHERE edits <= 2) AS matched USING (destination)
QUALIFY row_number() OVER (PARTITION BY destination ORDER BY matched.match_kind, edits, port_id) = 1
