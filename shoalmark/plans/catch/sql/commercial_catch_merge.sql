-- The species' events from each database's authoritative period, numbered without gaps.
-- uses: coded_catch
SELECT database_name, trip_id, event_id, min(best_date) AS event_date, sum(kg) AS catch_kg,
       row_number() OVER (ORDER BY database_name, trip_id, event_id) AS eid
FROM coded_catch
WHERE species_code = '396' AND best_date IS NOT NULL
  AND (fid NOT BETWEEN 2 AND 5 OR log_type = 'FISHER LOG')
  AND (database_name IN ('ARCHIVE', 'LINELOG')
       OR database_name = 'TRAWLLOG' AND best_date BETWEEN DATE '1996-01-01' AND DATE '2007-03-31'
       OR database_name = 'FLEETOPS' AND fid = 1 AND best_date >= DATE '2007-04-01'
       OR database_name = 'FLEETOPS' AND fid BETWEEN 2 AND 5 AND best_date >= DATE '2006-04-01')
GROUP BY database_name, trip_id, event_id
