-- The bycatch group of each fish species.
SELECT species_code,
       CASE WHEN species_code = '396' THEN 'target' WHEN species_code = '602' THEN 'turbot'
            WHEN species_code IN ('224', '225') THEN 'hake' WHEN taxon IN ('rockfish', 'flatfish', 'shark') THEN taxon
            ELSE 'other' END AS fish_group
FROM species_codes
WHERE is_fish
