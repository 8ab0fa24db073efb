-- The agreement between primary readings and precision tests.
-- uses: age_reader_table
SELECT species_code, count(*) AS n_pairs, count(*) FILTER (read2 = read3) / count(*) AS share_equal,
       count(*) FILTER (abs(read2 - read3) <= 1) / count(*) AS share_within_1,
       avg(read3) - avg(read2) AS mean_difference,
       avg(list_stddev_samp([read2, read3]) / list_avg([read2, read3])) AS mean_cv
FROM age_reader_table
WHERE read2 > 0 AND read3 > 0
GROUP BY species_code
