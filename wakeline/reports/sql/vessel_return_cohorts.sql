-- uses: silver, delivery_dates
WITH active AS (SELECT DISTINCT mmsi, report_date FROM silver JOIN delivery_dates USING (report_date)),
members AS (SELECT mmsi, min(report_date) AS cohort_date FROM active GROUP BY mmsi),
cohorts AS (SELECT cohort_date, count(*) AS cohort_size FROM members GROUP BY cohort_date)
SELECT
    cohort_date,
    (report_date - cohort_date)::INTEGER AS days_later,
    count(*) AS n_vessels,
    cohort_size,
    n_vessels / cohort_size AS "share"
FROM active
JOIN members USING (mmsi)
JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_size
