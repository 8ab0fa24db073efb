-- Each tow's stratum under five depth rules, with limits read from the stratum labels.
WITH bands AS (
    SELECT stratum_id, survey_id, split_part(label, ':', 1) AS name,
           try_cast(regexp_extract(label, ':([0-9]+)-', 1) AS DOUBLE) AS low,
           try_cast(regexp_extract(label, '-([0-9]+)m$', 1) AS DOUBLE) AS high
    FROM survey_strata
    WHERE regexp_full_match(label, '[^:]*:[0-9]+-[0-9]+m')
), tows AS (
    SELECT set_id, stratum_id, bands.survey_id, name, unnest(['begin', 'end', 'min', 'max', 'mean']) AS strategy,
           unnest([start_depth_m, end_depth_m, least(start_depth_m, end_depth_m), greatest(start_depth_m, end_depth_m),
                   list_avg([start_depth_m, end_depth_m])]) AS depth_m
    FROM survey_sets JOIN bands USING (stratum_id)
    WHERE gear_code = 1
)
SELECT set_id, strategy, depth_m, stratum_id AS old_stratum_id,
       (SELECT min(bands.stratum_id) FROM bands
        WHERE bands.survey_id = tows.survey_id AND bands.name = tows.name AND low <= depth_m AND depth_m < high
       ) AS new_stratum_id
FROM tows
