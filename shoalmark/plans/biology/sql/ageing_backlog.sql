-- The samples with more otoliths than ages.
SELECT sample_id, species_code, year(trip_start)::INT AS year, count(*) AS n_otoliths,
       count(*) FILTER (age > 0) AS n_aged,
       min(serial_no) AS first_serial, max(serial_no) AS last_serial,
       string_agg(DISTINCT tray, '+' ORDER BY tray) AS trays
FROM specimens JOIN bio_samples USING (sample_id)
WHERE has_otolith
GROUP BY 1, 2, 3
HAVING n_aged < n_otoliths
