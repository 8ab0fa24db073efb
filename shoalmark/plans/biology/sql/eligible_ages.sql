-- The fish whose ages are reliable.
-- uses: trusted_ages
SELECT specimen_id, sample_id, species_code, year, sex, age, length_cm FROM trusted_ages WHERE methods = 'strict'
