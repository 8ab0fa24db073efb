-- Tonnes by source, year, major area, fishery and category, with the logs both together and by database.
-- uses: coastal_logs, slip_catch_extract
WITH records AS (
    SELECT 'logs' AS source, year, major, fid, landed, discard, orf, target FROM coastal_logs
    UNION ALL SELECT database_name, year, major, fid, landed, discard, orf, target FROM coastal_logs
    UNION ALL SELECT 'slips', year, major, fid, landed, discard, orf, target FROM slip_catch_extract
)
SELECT source, year, major, fid, category, sum(kg) / 1000 AS tonnes
FROM (SELECT *, unnest(['landed', 'discard', 'orf', 'target', 'trf']) AS category,
             unnest([landed, discard, orf, target, landed + orf]) AS kg
      FROM records)
GROUP BY ALL
