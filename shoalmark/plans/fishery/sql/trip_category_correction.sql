-- The category that targets and hail comments suggest for trips hailed as shoreside hake.
SELECT trip_id,
       CASE WHEN other OR regexp_matches(concat(hail_out_comment, ' ', hail_in_comment), 'ottom|option|groun', 'i')
                 OR hail_out_comment ILIKE '%rtv%' THEN 'OPT A - QUOTA'
            WHEN hake AND hail_out_comment IS NULL THEN trip_category END AS corrected_category,
       CASE WHEN hake THEN 'HAKE' WHEN other THEN 'OTHER GF' END AS target
FROM (SELECT *, list_contains(target_codes, '225') AS hake,
             len(list_filter(target_codes, lambda code: code <> '225')) > 0 AS other
      FROM fishing_trips)
WHERE trip_category = 'OPT A - HAKE QUOTA (SHORESIDE)' AND trip_start > TIMESTAMP '2020-04-01'
