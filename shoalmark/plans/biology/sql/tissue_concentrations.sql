-- Each assay in milligrams per kilogram of dry tissue.
WITH factors AS (
    SELECT specimen_id, assay,
           CASE WHEN assay.amount_unit = 'mcg' THEN 1e-3 WHEN assay.amount_unit = 'mg' THEN 1
                WHEN assay.amount_unit IN ('g', 'pct', 'pdw', 'ppm', 'ppt') THEN 1e3
                WHEN assay.amount_unit IN ('kg', 'L') THEN 1e6 END AS to_mg,
           CASE WHEN assay.per_unit = 'mcg' THEN 1e-9 WHEN assay.per_unit = 'mg' THEN 1e-6
                WHEN assay.per_unit IN ('kg', 'L', 'ppt') THEN 1 WHEN assay.per_unit IN ('pct', 'pdw') THEN 1e-1
                WHEN assay.per_unit = 'ppm' THEN 1e3 ELSE 1e-3 END AS to_kg,
           CASE WHEN assay.amount_unit = 'pdw' THEN 0 ELSE assay.moisture END AS water
    FROM specimens
    WHERE assay IS NOT NULL
)
SELECT specimen_id,
       assay.amount * coalesce(to_mg, 1) / nullif(assay.per_amount * to_kg * (1 - water), 0) AS concentration,
       CASE WHEN to_mg IS NULL THEN assay.amount_unit ELSE 'mg' END || '/kg' AS unit
FROM factors
