-- Each species' heaviest grounds, up to 95% of its catch.
-- uses: coded_catch
SELECT species_code, major, minor, locality, row_number() OVER ranked::INT AS rank, sum(kg) / 1000 AS tonnes,
       sum(kg) / sum(sum(kg)) OVER whole AS share,
       sum(sum(kg)) OVER ranked / sum(sum(kg)) OVER whole AS cumulative_share
FROM coded_catch
WHERE species_code IS NOT NULL AND kg > 0
GROUP BY species_code, major, minor, locality
WINDOW whole AS (PARTITION BY species_code),
       ranked AS (PARTITION BY species_code ORDER BY sum(kg) DESC, major, minor, locality)
QUALIFY cumulative_share <= 0.95
