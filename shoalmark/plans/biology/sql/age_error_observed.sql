-- Votes for each possible age from the ranges that readers recorded.
WITH cast_votes AS (
    SELECT species_code, entry.age, unnest(range(entry.min_age, entry.max_age + 1)) AS candidate
    FROM (SELECT species_code, unnest(readings) AS entry FROM specimens JOIN bio_samples USING (sample_id))
    WHERE entry.reading_type IN (2, 3) AND entry.age BETWEEN 1 AND 45
      AND entry.min_age BETWEEN 1 AND entry.max_age AND entry.max_age < 1000
), tallies AS (
    SELECT species_code, age, least(coalesce(candidate, age), 45)::INT AS possible_age, count(*) AS votes
    FROM (SELECT species_code, unnest(range(1, 46))::INT AS age FROM (SELECT DISTINCT species_code FROM cast_votes))
    LEFT JOIN cast_votes USING (species_code, age)
    GROUP BY ALL
)
SELECT *, votes / sum(votes) OVER (PARTITION BY species_code, age) AS proportion FROM tallies
