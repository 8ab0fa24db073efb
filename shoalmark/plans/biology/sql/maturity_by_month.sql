-- The share of each maturity stage by species, sex and month.
WITH counts AS (
    SELECT species_code, sex, month(sample_date)::INT AS month, stage::INT AS maturity,
           count(*) FILTER (maturity = stage) AS n,
           count(*) FILTER (maturity = stage) / count(*) AS share
    FROM specimens JOIN bio_samples USING (sample_id), range(1, 8) AS stages (stage)
    WHERE sex IN (1, 2) AND maturity BETWEEN 1 AND 7 AND sample_date IS NOT NULL AND trip_type BETWEEN 1 AND 5
      AND sample_type IN (1, 2, 6, 7) AND major BETWEEN 3 AND 9
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN share = 0 THEN 0 WHEN share <= 0.05 THEN 1 WHEN share <= 0.1 THEN 2 WHEN share <= 0.25 THEN 3
               WHEN share <= 0.5 THEN 4 ELSE 5 END AS share_class
FROM counts
