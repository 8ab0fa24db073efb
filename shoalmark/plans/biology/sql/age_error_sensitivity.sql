-- Ageing-error matrices from the spread of length at age, and from widened reader ranges.
-- uses: age_reader_table
WITH RECURSIVE lengths AS (
    SELECT species_code, least(read1, 50) AS age, CASE WHEN length_mm > 0 THEN length_mm / 10 END AS cm
    FROM age_reader_table JOIN specimens USING (specimen_id)
    WHERE read1 > 0
), ages AS (
    SELECT species_code, age, count(cm) AS n,
           greatest(stddev_samp(cm) / avg(cm), CASE WHEN age <= 6 THEN 0.25 ELSE 0 END) AS cv
    FROM (SELECT DISTINCT species_code, unnest(range(1, 51))::INT AS age FROM lengths)
    LEFT JOIN lengths USING (species_code, age)
    GROUP BY species_code, age
), passes AS (
    SELECT species_code, 0 AS pass, list(n ORDER BY age) AS counts, list(cv ORDER BY age) AS cvs
    FROM ages
    GROUP BY species_code
    UNION ALL
    SELECT species_code, pass + 1, counts,
           [CASE WHEN counts[i] < 2 AND cvs[i] = 0 THEN (cvs[greatest(i - 1, 1)] + cvs[least(i + 1, 50)]) / 2
                 ELSE cvs[i] END FOR i IN range(1, 51)]
    FROM passes
    WHERE pass < 50
), cast_votes AS (
    SELECT species_code, entry.age, unnest(range(entry.min_age, entry.max_age + 1)) AS candidate
    FROM (SELECT species_code, unnest(readings) AS entry FROM specimens JOIN bio_samples USING (sample_id))
    WHERE entry.reading_type IN (2, 3) AND entry.age BETWEEN 1 AND 45
      AND entry.min_age BETWEEN 1 AND entry.max_age AND entry.max_age < 1000
), reaches AS (
    SELECT species_code, age,
           unnest(range(greatest(coalesce(min(candidate), age) - 2, 1), coalesce(max(candidate), age) + 11))
               AS candidate
    FROM (SELECT DISTINCT species_code, unnest(range(1, 46))::INT AS age FROM cast_votes)
    LEFT JOIN cast_votes USING (species_code, age)
    GROUP BY species_code, age
), weights AS (
    SELECT species_code, 'length_cv' AS model, age, age + step AS candidate, sd_age,
           CASE WHEN sd_age = 0 THEN (step = 0)::INT ELSE exp(-step * step / (2 * sd_age * sd_age)) END AS weight
    FROM (SELECT species_code, age, age * cvs[age] AS sd_age, unnest([-1, 0, 1]) AS step
          FROM ages JOIN passes USING (species_code) WHERE pass = 50)
    WHERE age <= 45 AND age + step > 0
    UNION ALL
    SELECT species_code, 'widened', age, candidate, NULL, 1
    FROM reaches LEFT JOIN cast_votes USING (species_code, age, candidate)
)
SELECT species_code, model, age, least(candidate, 45)::INT AS possible_age,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY species_code, model, age) AS proportion, sd_age
FROM weights
GROUP BY species_code, model, age, possible_age, sd_age
