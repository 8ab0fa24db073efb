-- The numbers that each spelling of sector and gear receives.
-- uses: coded_catch
SELECT fishery_sector, gear, fid, gear_no, count(*) AS n_rows FROM coded_catch GROUP BY ALL
