-- Four passes of local lines through each species' spread at age, the later ones weighted against outliers.
-- uses: age_cv_smoothing
WITH RECURSIVE fits AS (
    SELECT species_code, age, sd_age, 0 AS pass, sd_age AS fit FROM age_cv_smoothing
    UNION ALL
    SELECT species_code, age, sd_age, pass + 1,
           CASE WHEN count(*) FILTER (w > 0) < 2 THEN fit
                ELSE (sum(w * d * d) * sum(w * y) - sum(w * d) * sum(w * d * y))
                     / (sum(w) * sum(w * d * d) - sum(w * d) ** 2) END
    FROM (
        SELECT target.*, point.age - target.age AS d, point.sd_age AS y,
               greatest(12, 25 - target.age, target.age - 26) AS h,
               greatest(1 - (abs(d) / h) ** 3, 0) ** 3 * greatest(1 - (e / (6 * m)) ** 2, 0) ** 2 AS w
        FROM fits AS target
        JOIN (
            SELECT *, abs(sd_age - fit) AS e, greatest(median(e) OVER (PARTITION BY species_code), 0.000001) AS m
            FROM fits
        ) AS point USING (species_code)
        WHERE target.pass < 4
    )
    GROUP BY species_code, age, sd_age, pass, fit
)
SELECT species_code, age, sd_age, greatest(fit, 0.00005) AS sd_smooth FROM fits WHERE pass = 4
