-- Each sample's stratum, taken from its survey set where it has none.
SELECT sample_id, coalesce(samples.stratum_id, sets.stratum_id) AS stratum_id,
       CASE WHEN samples.stratum_id IS NOT NULL THEN 'sample'
           WHEN sets.stratum_id IS NOT NULL THEN 'set' ELSE 'none' END AS origin
FROM bio_samples AS samples LEFT JOIN survey_sets AS sets USING (set_id)
