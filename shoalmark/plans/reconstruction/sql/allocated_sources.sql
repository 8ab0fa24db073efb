-- The tabulation after unknown areas, and then unknown fisheries, are spread by their usual shares.
-- uses: tabulated_sources
WITH area_fractions AS (
    SELECT *, coalesce(tonnes / nullif(sum(tonnes) OVER season, 0), 0) AS fraction
    FROM tabulated_sources
    WHERE major <> 0
    WINDOW season AS (PARTITION BY source, fid, category, year)
    QUALIFY count(*) FILTER (tonnes > 0) OVER season > 2
), area_shares AS (
    SELECT source, fid, category, major, sum(fraction) / any_value(n_years) AS part
    FROM (SELECT *, count(DISTINCT year) OVER (PARTITION BY source, fid, category) AS n_years FROM area_fractions)
    GROUP BY ALL
), placed AS (
    SELECT source, year, major, fid, category, sum(tonnes) AS tonnes
    FROM (SELECT * FROM tabulated_sources WHERE major <> 0
          UNION ALL
          SELECT source, year, area_shares.major, fid, category, tonnes * part
          FROM tabulated_sources AS unplaced JOIN area_shares USING (source, fid, category)
          WHERE unplaced.major = 0)
    GROUP BY ALL
), fishery_fractions AS (
    SELECT *, coalesce(tonnes / nullif(sum(tonnes) OVER season, 0), 0) AS fraction
    FROM placed
    WHERE fid <> 0
    WINDOW season AS (PARTITION BY source, major, category, year)
    QUALIFY count(*) FILTER (tonnes > 0) OVER season > 2
), fishery_shares AS (
    SELECT source, major, category, fid, sum(fraction) / any_value(n_years) AS part
    FROM (SELECT *, count(DISTINCT year) OVER (PARTITION BY source, major, category) AS n_years FROM fishery_fractions)
    GROUP BY ALL
)
SELECT source, year, major, fid, category, sum(tonnes) AS tonnes
FROM (SELECT * FROM placed WHERE fid <> 0
      UNION ALL
      SELECT source, year, major, fishery_shares.fid, category, tonnes * part
      FROM placed JOIN fishery_shares USING (source, major, category)
      WHERE placed.fid = 0)
GROUP BY ALL
HAVING abs(sum(tonnes)) > 1e-9
