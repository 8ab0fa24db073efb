-- The cumulative age distribution of each species, sex and gear.
-- uses: eligible_ages
SELECT *, sum(n) OVER (PARTITION BY species_code, sex, level ORDER BY age)
          / sum(n) OVER (PARTITION BY species_code, sex, level) AS cumulative
FROM (
    SELECT species_code, sex, gear_code AS level, least(age, 60) AS age, count(*) AS n
    FROM eligible_ages JOIN bio_samples USING (sample_id, species_code)
    WHERE gear_code IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
