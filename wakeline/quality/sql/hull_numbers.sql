-- Each reported hull number, and whether its check digit is right.
-- uses: silver
SELECT
    imo,
    CASE
        WHEN imo BETWEEN 1000000 AND 9999999
            THEN list_sum([imo // (10 ** place)::BIGINT % 10 * (place + 1) FOR place IN range(1, 7)]) % 10 = imo % 10
        ELSE false
    END AS well_formed
FROM (SELECT DISTINCT imo FROM silver WHERE imo IS NOT NULL)
