-- Catch-weighted commercial proportions at age for each stock and fleet, and under the stock 'pooled' for all together.
-- uses: specimen_extract, coded_catch, assessed_stocks
WITH fleets (gear, codes, numbers) AS (
    VALUES ('bottom trawl', [1], [1]), ('midwater trawl', [6], [3]), ('trap', [2], [2]), ('line', [4, 5], [4, 5]),
           ('all', NULL, NULL)
), sampled AS (
    SELECT sample_id, stock, gear
    FROM (SELECT *, [major, minor, locality, longitude, latitude] AS place FROM bio_samples)
    JOIN assessed_stocks USING (species_code, place)
    JOIN fleets ON codes IS NULL OR gear_code IN codes
    UNION ALL SELECT sample_id, 'pooled', 'all' FROM bio_samples
), fished AS (
    SELECT species_code, stock, fleets.gear, best_date, kg
    FROM (SELECT *,
                 [try_cast(major_code AS INT), try_cast(minor_code AS INT), locality_code, longitude, latitude] AS place
          FROM coded_catch)
    JOIN assessed_stocks USING (species_code, place)
    JOIN fleets ON numbers IS NULL OR gear_no IN numbers
    UNION ALL SELECT species_code, 'pooled', 'all', best_date, kg FROM coded_catch
), fish AS (
    SELECT species_code, sampled.stock, gear, bio_trip_id, set_id, sample_date, sex, least(age, 60) AS age,
           CASE WHEN catch_kg > 0 THEN catch_kg ELSE 1 END AS kg
    FROM specimen_extract
    JOIN (SELECT specimen_id, coalesce(ageing_method, 0) AS method, has_otolith, resolution_code FROM specimens)
         USING (specimen_id)
    JOIN bio_samples USING (sample_id, species_code, trip_type)
    JOIN sampled USING (sample_id)
    WHERE sex IN (1, 2) AND sample_date IS NOT NULL AND trip_type IN (1, 4, 5)
      AND sample_type IN (0, 1, 2, 5, 6, 7, 8, 17) AND age > 0 AND resolution_code IS DISTINCT FROM 9
      AND (method IN (2, 3, 4, 17) OR method IN (1, 16) AND age <= 3 OR method = 0 AND has_otolith AND year >= 1980)
    QUALIFY max(age) OVER (PARTITION BY species_code, sampled.stock, gear, year) > 3
), trips AS (
    SELECT species_code, stock, gear, bio_trip_id, sum(kg) AS trip_kg, year(max(latest))::INT AS year,
           ceil((dayofyear(max(latest)) - 0.5) / 91.5) AS quarter
    FROM (SELECT species_code, stock, gear, bio_trip_id, set_id, avg(kg) AS kg, max(sample_date) AS latest
          FROM fish GROUP BY ALL)
    GROUP BY species_code, stock, gear, bio_trip_id
), fishery AS (
    SELECT species_code, stock, gear, year(best_date) AS year, ceil((dayofyear(best_date) - 0.5) / 91.5) AS quarter,
           sum(kg) / 1000 AS tonnes
    FROM fished
    GROUP BY ALL
), weighted AS (
    SELECT species_code, stock, gear, trips.year, sex, age,
           trip_kg / avg(trip_kg) OVER (PARTITION BY species_code, stock, gear, year, quarter)
           * CASE WHEN tonnes > 0 THEN tonnes ELSE 1 END AS weight
    FROM fish JOIN trips USING (species_code, stock, gear, bio_trip_id)
    LEFT JOIN fishery USING (species_code, stock, gear, year, quarter)
)
SELECT species_code, stock, gear, year, sex, age, count(*) AS n,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY species_code, stock, gear, year) AS proportion
FROM weighted
GROUP BY species_code, stock, gear, year, sex, age
