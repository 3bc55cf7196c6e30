-- uses: legs
WITH drawn AS (
    SELECT
        mmsi,
        report_date,
        from_latitude AS y1,
        latitude AS y2,
        from_longitude - shift AS x1,
        longitude + (unwrapping - shift) AS x2
    FROM (SELECT *, unnest(list_distinct([0, unwrapping])) AS shift FROM legs WHERE is_sailed)
),
sides AS (
    SELECT
        passage_id,
        mmsi,
        report_date,
        (longitude_b - longitude_a) * (y1 - latitude_a) > (latitude_b - latitude_a) * (x1 - longitude_a) AS starts_left,
        (longitude_b - longitude_a) * (y2 - latitude_a) > (latitude_b - latitude_a) * (x2 - longitude_a) AS ends_left,
        sign((x2 - x1) * (latitude_a - y1) - (y2 - y1) * (longitude_a - x1)) AS side_of_a,
        sign((x2 - x1) * (latitude_b - y1) - (y2 - y1) * (longitude_b - x1)) AS side_of_b
    FROM drawn
    JOIN passage_lines
        ON least(y1, y2) <= greatest(latitude_a, latitude_b) AND greatest(y1, y2) >= least(latitude_a, latitude_b)
)
SELECT
    passage_id,
    report_date,
    if(starts_left, 'left_to_right', 'right_to_left') AS direction,
    count(*) AS n_crossings,
    count(DISTINCT mmsi) AS n_vessels
FROM sides
WHERE starts_left <> ends_left AND side_of_a * side_of_b <= 0
GROUP BY ALL
