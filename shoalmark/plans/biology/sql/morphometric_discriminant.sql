-- The discriminant score of the fully measured look-alike rockfish.
WITH entries AS (
    SELECT specimen_id, entry.attribute,
           max(entry.amount * CASE
               WHEN entry.attribute IN ('raker_count', 'dorsal_ray_count') OR entry.unit = 'mm' THEN 1
                                   WHEN entry.unit = 'cm' THEN 10 END) AS amount
    FROM (SELECT specimen_id, unnest(measures) AS entry FROM specimens JOIN bio_samples USING (sample_id)
        WHERE species_code = '394')
    WHERE entry.amount > 0 AND entry.attribute IS NOT NULL
    GROUP BY 1, 2
), scored AS (
    SELECT specimen_id,
           (101.557 * m['dorsal_spine'] + 52.453 * m['snout'] + 51.920 * m['raker_length'] - 38.604 * m['pelvic_ray']
            - 22.601 * m['soft_dorsal_base'] - 10.203 * m['preanal']) / m['standard_length']
           + 0.294 * m['raker_count'] + 0.564 * m['dorsal_ray_count'] - 10.445 AS score
    FROM (SELECT specimen_id, map(list(attribute), list(amount)) AS m FROM entries GROUP BY specimen_id)
)
SELECT *, CASE WHEN score > 0 THEN 'spotted' ELSE 'plain' END AS form FROM scored WHERE score IS NOT NULL
