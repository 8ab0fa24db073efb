-- Length histograms with cumulative shares and tail counts.
WITH bins AS (
    SELECT species_code, year(sample_date)::INT AS year, trip_type, ceil(length_mm / 10)::INT AS length_bin,
           count(*) AS n
    FROM specimens JOIN bio_samples USING (sample_id)
    WHERE length_mm > 0 AND sample_date IS NOT NULL AND trip_type BETWEEN 1 AND 4
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER whole AS frequency, sum(n) OVER (whole ORDER BY length_bin) / sum(n) OVER whole AS cumulative,
       sum(n) OVER (whole ORDER BY length_bin DESC)::BIGINT AS n_tail
FROM bins
WINDOW whole AS (PARTITION BY species_code, year, trip_type)
QUALIFY sum(n) OVER whole >= 50
