-- Historical tonnes: the largest competing source plus the complementary ones.
WITH sources AS (
    SELECT catch_year AS year, major, nation, fishery, source_name, merge_rule,
           coalesce(sum(catch_kg) FILTER (species_code = '396'), 0) / 1000 AS pop,
           coalesce(sum(catch_kg) FILTER (species_code <> '396'), 0) / 1000 AS orf,
           coalesce(sum(catch_kg), 0) / 1000 AS trf
    FROM catch_history
    WHERE major = 1 OR major BETWEEN 3 AND 9
    GROUP BY ALL
)
SELECT year, major, nation, fishery,
       coalesce(max(pop) FILTER (merge_rule = 'max'), 0) + coalesce(sum(pop) FILTER (merge_rule = 'add'), 0) AS pop,
       coalesce(max(orf) FILTER (merge_rule = 'max'), 0) + coalesce(sum(orf) FILTER (merge_rule = 'add'), 0) AS orf,
       coalesce(max(trf) FILTER (merge_rule = 'max'), 0) + coalesce(sum(trf) FILTER (merge_rule = 'add'), 0) AS trf
FROM sources
GROUP BY year, major, nation, fishery
