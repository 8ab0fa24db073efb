-- The catch rows with the kilograms that came aboard, counted fish included.
-- uses: coded_catch
SELECT coded_catch.*,
       CASE WHEN landed_kg > 0 THEN landed_kg WHEN landed_pcs > 0 THEN landed_pcs * coalesce(mean_kg, 0.5) ELSE 0 END
       + CASE WHEN discarded_kg > 0 THEN discarded_kg WHEN discarded_pcs > 0 THEN discarded_pcs * coalesce(mean_kg, 0.5)
              ELSE 0 END AS hauled_kg
FROM coded_catch LEFT JOIN species_codes USING (species_code)
