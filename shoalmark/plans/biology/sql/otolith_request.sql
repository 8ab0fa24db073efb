-- Five hundred age readings a year shared among the trawl samples, within their unread otoliths.
-- uses: sampled_quarter_catch
WITH samples AS (
    SELECT sample_id, species_code, year(sample_date)::INT AS year,
           ceil((dayofyear(sample_date) - 0.5) / 91.5)::INT AS quarter,
           CASE WHEN catch_kg > 0 THEN catch_kg ELSE 1 END AS kg,
           (SELECT count(*) FROM specimens
            WHERE specimens.sample_id = bio_samples.sample_id AND sex IN (1, 2) AND has_otolith
                AND coalesce(age, 0) = 0) AS n_free
    FROM bio_samples
    WHERE trip_type IN (1, 4) AND gear_code = 1 AND major BETWEEN 3 AND 9
), wishes AS (
    SELECT sample_id, species_code, year, n_free,
           500 * share * kg / sum(kg) OVER (PARTITION BY species_code, year, quarter) AS wanted
    FROM samples JOIN sampled_quarter_catch USING (species_code, year, quarter)
), takers AS (
    SELECT * FROM wishes WHERE n_free >= 10 AND wanted > 0
), tested AS (
    -- A sample is full if the budget still holds when the common factor is just enough to fill it.
    SELECT *, (SELECT sum(least(other.n_free, other.wanted * takers.n_free / takers.wanted)) FROM takers AS other
               WHERE other.species_code = takers.species_code AND other.year = takers.year) <= 500 AS is_full
    FROM takers
), allocations AS (
    SELECT sample_id,
           CASE WHEN is_full THEN n_free
                ELSE wanted * (500 - coalesce(sum(n_free) FILTER (is_full) OVER whole, 0))
                    / sum(wanted) FILTER (NOT is_full) OVER whole
           END AS amount
    FROM tested
    WINDOW whole AS (PARTITION BY species_code, year)
)
SELECT wishes.*, coalesce(amount, 0) AS allocated FROM wishes LEFT JOIN allocations USING (sample_id)
