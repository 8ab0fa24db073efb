-- The sexed fish with a trusted age, under the strict list of ageing methods and again under the wide one.
-- uses: specimen_extract
WITH kept AS (
    SELECT methods, specimen_extract.*, maturity
    FROM specimen_extract
    JOIN (SELECT specimen_id, coalesce(ageing_method, 0) AS method, has_otolith, resolution_code, maturity,
                 unnest(['strict', 'wide']) AS methods
          FROM specimens) USING (specimen_id)
    WHERE year IS NOT NULL AND age > 0 AND resolution_code IS DISTINCT FROM 9
      AND (method IN (3, 17) OR method IN (2, 4) AND methods = 'wide' OR method IN (1, 16) AND age <= 3
           OR method = 0 AND has_otolith AND year >= 1980)
    QUALIFY max(age) OVER (PARTITION BY methods, species_code, year) > 3
)
SELECT methods, specimen_id, sample_id, species_code, year, sex, age, length_cm, maturity FROM kept WHERE sex IN (1, 2)
