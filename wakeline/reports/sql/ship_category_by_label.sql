-- uses: silver
SELECT
    ship_type,
    ship_type_category AS category_by_code,
    CASE
        WHEN ship_type IN ('cargo', 'tanker', 'passenger', 'tug', 'fishing') THEN upper(ship_type[1]) || ship_type[2:]
        ELSE ship_type_category
    END AS category_by_label,
    count(*) AS n_reports,
    count(DISTINCT mmsi) AS n_vessels
FROM silver
GROUP BY ALL
