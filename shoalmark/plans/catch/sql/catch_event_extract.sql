-- Per event, the landings and discards of the species, other rockfish, and the fishery's target.
-- uses: fishing_event_records
WITH weighed AS (
    SELECT database_name, trip_id, event_id, species_code, taxon, log_type,
           CASE WHEN is_fish THEN coalesce(nullif(landed_kg, 0), landed_pcs * coalesce(mean_kg, 1), 0) END AS kept,
           CASE WHEN is_fish THEN coalesce(nullif(discarded_kg, 0), discarded_pcs * coalesce(mean_kg, 1), 0) END
               AS dumped
    FROM merged_catch LEFT JOIN species_codes USING (species_code)
), summed AS (
    SELECT database_name, trip_id, event_id, fid, gear_no, event_date, major, minor, locality, depth_m,
           coalesce(sum(kept) FILTER (species_code = '396'), 0) AS landed,
           coalesce(sum(dumped) FILTER (species_code = '396'), 0) AS discard,
           coalesce(sum(kept) FILTER (species_code <> '396' AND taxon = 'rockfish'), 0) AS orf,
           coalesce(sum(kept) FILTER (CASE fid
               WHEN 1 THEN taxon = 'rockfish'
               WHEN 2 THEN species_code = '614'
               WHEN 3 THEN species_code IN ('454', '455')
               WHEN 4 THEN species_code IN ('042', '044', '467')
               WHEN 5 THEN species_code IN ('407', '424', '431', '433', '442') END), 0) AS target,
           count(*) FILTER (log_type = 'OBSERVER LOG') > 0 AS observed
    FROM fishing_event_records JOIN weighed USING (database_name, trip_id, event_id)
    GROUP BY ALL
)
SELECT * FROM summed WHERE landed > 0 OR discard > 0 OR orf > 0 OR target > 0
