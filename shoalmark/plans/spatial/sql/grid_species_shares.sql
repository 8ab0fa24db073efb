-- The widespread species' kilograms and shares in each map cell.
-- uses: coded_catch
WITH cells AS (
    SELECT floor((round(longitude * 10000) + 1342000) / 1000)::INT AS cell_x,
           floor((round(latitude * 10000) - 496000) / 750)::INT AS cell_y, species_code, sum(kg) AS kg
    FROM coded_catch
    WHERE species_code IS NOT NULL AND kg > 0
    GROUP BY ALL
)
SELECT *, kg / sum(kg) OVER (PARTITION BY cell_x, cell_y) AS share
FROM cells
WHERE cell_x BETWEEN 0 AND 71 AND cell_y BETWEEN 0 AND 68
QUALIFY 10 * count(*) OVER (PARTITION BY species_code) >= count(DISTINCT (cell_x, cell_y)) OVER ()
