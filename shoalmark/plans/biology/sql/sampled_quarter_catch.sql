-- The catch that each sampled quarter stands for.
-- uses: coded_catch
WITH sampled AS (
    SELECT DISTINCT species_code, year(sample_date)::INT AS year,
           ceil((dayofyear(sample_date) - 0.5) / 91.5)::INT AS quarter
    FROM bio_samples
    WHERE sample_date IS NOT NULL AND trip_type IN (1, 4) AND gear_code = 1 AND major BETWEEN 3 AND 9
), caught AS (
    SELECT species_code, year(best_date)::INT AS year, ceil((dayofyear(best_date) - 0.5) / 91.5) AS caught_in,
           greatest(sum(kg), 0) AS kg
    FROM coded_catch
    WHERE major_code IN ('03', '04', '05', '06', '07', '08', '09')
    GROUP BY ALL
), nearest AS (
    SELECT * FROM sampled JOIN caught USING (species_code, year)
    QUALIFY rank() OVER (PARTITION BY species_code, year, caught_in ORDER BY abs(quarter - caught_in)) = 1
), assigned AS (
    SELECT species_code, year, quarter, coalesce(sum(kg) FILTER (quarter = caught_in), 0) AS own_kg,
           coalesce(sum(kg / ties), 0) AS assigned_kg
    FROM sampled
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY species_code, year, caught_in) AS ties FROM nearest)
         USING (species_code, year, quarter)
    GROUP BY species_code, year, quarter
)
SELECT *, coalesce(assigned_kg / nullif(sum(assigned_kg) OVER whole, 0), 1 / count(*) OVER whole) AS share
FROM assigned
WINDOW whole AS (PARTITION BY species_code, year)
