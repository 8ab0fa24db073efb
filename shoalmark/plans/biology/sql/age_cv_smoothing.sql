-- The readers' coefficient of variation at each age, with gaps filled by fifty passes of neighbour means.
-- uses: age_reader_table
WITH RECURSIVE readings AS (
    SELECT species_code, least(read1, 50) AS age,
           unnest([nullif(read2, 0), nullif(read3, 0), nullif(read4, 0)]) AS other
    FROM age_reader_table
    WHERE read1 > 0
), ages AS (
    SELECT species_code, age, count(other) AS n, avg(other) AS mean_read,
           greatest(stddev_samp(other) / avg(other), CASE WHEN age <= 6 THEN 0.25 ELSE 0 END) AS cv
    FROM (SELECT DISTINCT species_code, unnest(range(1, 51))::INT AS age FROM readings)
    LEFT JOIN readings USING (species_code, age)
    GROUP BY species_code, age
), passes AS (
    SELECT species_code, 0 AS pass, list(n ORDER BY age) AS counts, list(cv ORDER BY age) AS cvs FROM ages
    GROUP BY species_code
    UNION ALL
    SELECT species_code, pass + 1, counts,
           [CASE WHEN counts[i] < 2 AND cvs[i] = 0 THEN (cvs[greatest(i - 1, 1)] + cvs[least(i + 1, 50)]) / 2
               ELSE cvs[i] END
            FOR i IN range(1, 51)]
    FROM passes
    WHERE pass < 50
)
SELECT species_code, age, n, mean_read, cvs[age] AS cv, age * cvs[age] AS sd_age
FROM ages JOIN passes USING (species_code)
WHERE pass = 50
