-- The species' landings and discards since 1918 by year, major area and fishery.
-- uses: modern_source_merge, reference_catch_ratios, observer_discard_rates, history_source_merge, early_gear_split
WITH grid AS (
    SELECT unnest(range(1918, (SELECT max(year) + 1 FROM modern_source_merge)))::INT AS year, major, fid, beta, gamma,
           delta,
           CASE fid WHEN 1 THEN 'trawl' WHEN 3 THEN 'trap' ELSE 'h&l' END AS fishery
    FROM reference_catch_ratios JOIN observer_discard_rates USING (major, fid)
), books AS (
    SELECT year, major, fishery, sum(trf) FILTER (nation = 'CA') AS home, sum(trf) FILTER (nation <> 'CA') AS abroad
    FROM history_source_merge
    GROUP BY ALL
), landings AS (
    SELECT year, major, fid, delta, coalesce(discard, 0) AS reported_discard, coalesce(target, 0) AS target,
           CASE WHEN year >= [1996, 2000, 2007, 2007, 1986][fid] THEN coalesce(landed, 0)
                WHEN year BETWEEN 1985 AND 1995 THEN gamma * coalesce(trf, 0)
                ELSE gamma * greatest(coalesce(trf, 0), beta * coalesce(home, 0)) END
           + gamma * beta * coalesce(abroad, 0) + coalesce(tonnes, 0) AS landed
    FROM grid
    LEFT JOIN modern_source_merge USING (year, major, fid)
    LEFT JOIN books USING (year, major, fishery)
    LEFT JOIN early_gear_split USING (year, major, fid)
), removals AS (
    SELECT year, major, unnest([fid, 10]) AS reported_fid, landed,
           CASE WHEN year < CASE fid WHEN 1 THEN 1954 ELSE 1986 END THEN 0
                WHEN year > CASE fid WHEN 1 THEN 1995 ELSE 2005 END THEN reported_discard
                WHEN fid IN (1, 5) THEN delta * landed ELSE delta * target END AS discard
    FROM landings
)
SELECT year, major, reported_fid AS fid, sum(landed) AS landed, sum(discard) AS discard, sum(landed + discard) AS total
FROM removals
GROUP BY year, major, reported_fid
