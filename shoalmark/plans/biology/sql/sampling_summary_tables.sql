-- Samples, fish, otoliths and ages by year against five sampling factors.
SELECT species_code, factor, coalesce(year(sample_date), year(trip_start), 999)::INT AS year,
       coalesce(code, 999) AS level,
       count(DISTINCT sample_id) AS n_samples, count(*) AS n_fish, count(*) FILTER (has_otolith) AS n_otoliths,
       count(*) FILTER (age > 0) AS n_aged
FROM (SELECT *, unnest(['major', 'trip_type', 'sample_type', 'gear_code', 'ageing_method']) AS factor,
             unnest([major, trip_type, sample_type, gear_code, ageing_method]) AS code
      FROM specimens JOIN bio_samples USING (sample_id))
GROUP BY ALL
