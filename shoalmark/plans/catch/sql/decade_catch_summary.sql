-- Yearly tonnes by species with decade means and places in a table of three blocks.
-- uses: coded_catch
WITH years AS (
    SELECT species_code, year(best_date)::INT AS year, sum(kg) / 1000 AS tonnes
    FROM coded_catch
    WHERE species_code IS NOT NULL AND best_date IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, (year - 1) // 10 * 10 AS decade,
           row_number() OVER (PARTITION BY species_code ORDER BY year) - 1 AS place,
           (count(*) OVER (PARTITION BY species_code) + 2) // 3 AS lines
    FROM years
)
SELECT species_code, year, tonnes, decade, avg(tonnes) OVER (PARTITION BY species_code, decade) AS decade_mean,
       (place // lines + 1)::INT AS block_no, (place % lines + 1)::INT AS line_no
FROM placed
