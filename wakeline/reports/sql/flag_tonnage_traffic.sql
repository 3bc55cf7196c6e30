-- uses: silver
WITH hull_days AS (
    SELECT days.*, flag, gross_tonnage
    FROM (SELECT imo, report_date, count(*) AS n_reports FROM silver WHERE imo IS NOT NULL GROUP BY ALL) AS days
    LEFT JOIN vessel_register ON vessel_register.imo = days.imo AND valid_from <= report_date
    QUALIFY row_number() OVER (PARTITION BY days.imo, report_date ORDER BY valid_from DESC, entry_id DESC) = 1
)
SELECT
    report_date,
    flag,
    sum(n_reports)::BIGINT AS n_reports,
    count(*) AS n_hulls,
    coalesce(sum(gross_tonnage), 0)::BIGINT AS gross_tonnage
FROM hull_days
GROUP BY ALL
