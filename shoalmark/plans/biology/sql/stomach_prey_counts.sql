-- Each predator's prey, counted, ranked and tidily named.
WITH meals AS (
    SELECT species_code AS predator_code, unnest(prey_codes) AS prey_code FROM specimens
    JOIN bio_samples USING (sample_id)
), names AS (
    SELECT species_code AS prey_code,
           array_to_string([
               CASE WHEN word IN ('and', 'or', 'in', 'on', 'sp.', 'spp.', 'unidentified', 'crabs', 'worms',
                   'matter') THEN word
                    ELSE upper(word[1]) || word[2:] END
               FOR word IN string_split(lower(common_name), ' ') IF word <> ''], ' ') AS prey_name
    FROM species_codes
)
SELECT predator_code, prey_code, prey_name, count(*) AS n,
       row_number() OVER (PARTITION BY predator_code ORDER BY count(*) DESC, prey_code)::INT AS rank
FROM meals LEFT JOIN names USING (prey_code)
WHERE prey_code IS NOT NULL
GROUP BY predator_code, prey_code, prey_name
