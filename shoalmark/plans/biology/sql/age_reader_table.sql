-- Each fish's greatest age under every type of reading, and the methods used.
SELECT specimen_id, species_code,
       greatest(max(entry.age) FILTER (entry.reading_type = 0), 0) AS read0,
       greatest(max(entry.age) FILTER (entry.reading_type = 1), 0) AS read1,
       greatest(max(entry.age) FILTER (entry.reading_type = 2), 0) AS read2,
       greatest(max(entry.age) FILTER (entry.reading_type = 3), 0) AS read3,
       greatest(max(entry.age) FILTER (entry.reading_type = 4), 0) AS read4,
       nullif(array_to_string(list_sort(list_distinct(list(entry.method))), '|'), '') AS methods
FROM (SELECT specimen_id, species_code, unnest(readings) AS entry FROM specimens JOIN bio_samples USING (sample_id))
GROUP BY specimen_id, species_code
