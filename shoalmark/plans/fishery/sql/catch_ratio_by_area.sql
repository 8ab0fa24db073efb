-- Mean record-level ratios of discards to landings by species, area and year.
WITH records AS (
    SELECT species_code, unnest([coalesce(major_code, '00'), 'TOT']) AS area, year(best_date)::INT AS year,
           CASE WHEN abs(discarded_kg) < 0.000005 THEN 0 WHEN abs(landed_kg) < 0.000005 THEN 1
                ELSE discarded_kg / landed_kg END AS record_ratio
    FROM merged_catch
    WHERE species_code IS NOT NULL AND best_date IS NOT NULL AND landed_kg IS NOT NULL AND discarded_kg IS NOT NULL
)
SELECT species_code, area, year, count(*) AS n_rows, avg(record_ratio) AS ratio,
       avg(avg(record_ratio)) OVER (PARTITION BY species_code, area) AS all_years_ratio
FROM records
GROUP BY species_code, area, year
