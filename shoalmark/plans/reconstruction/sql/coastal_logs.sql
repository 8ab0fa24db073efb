-- The dated events off the seamounts, with foreign fleets booked by their gear.
-- uses: catch_event_extract, seamounts
SELECT database_name, year(event_date)::INT AS year, major, depth_m, observed,
       landed, discard, orf, target, landed + orf AS trf,
       CASE WHEN fid <> 9 THEN fid WHEN gear_no IN (1, 3) THEN 1 WHEN gear_no = 2 THEN 3 WHEN gear_no = 4 THEN 5
            WHEN gear_no = 5 THEN 2 ELSE 0 END AS fid
FROM catch_event_extract ANTI JOIN seamounts USING (major, minor, locality)
WHERE event_date IS NOT NULL AND major IN (0, 1, 3, 4, 5, 6, 7, 8, 9) AND fid <> 8
