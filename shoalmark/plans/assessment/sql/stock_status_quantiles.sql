-- Quantiles of biomass and harvest rate relative to their sustainable levels, from complete draws.
WITH kept AS (
    SELECT *, CASE WHEN isfinite(estimate) THEN estimate END AS value FROM posterior_draws WHERE draw_no > 200
), levels AS (
    SELECT stock, run_id, draw_no, max(value) FILTER (quantity = 'Bmsy') AS bmsy,
           max(value) FILTER (quantity = 'Umsy') AS umsy
    FROM kept WHERE model_year IS NULL GROUP BY ALL
), years AS (
    SELECT stock, run_id, draw_no, model_year, max(value) FILTER (quantity = 'B') AS biomass,
           max(value) FILTER (quantity = 'U') AS harvest
    FROM kept WHERE model_year IS NOT NULL AND quantity IN ('B', 'U') GROUP BY ALL
), ratios AS (
    SELECT stock, model_year, biomass / nullif(bmsy, 0) AS b, harvest / nullif(umsy, 0) AS u
    FROM years LEFT JOIN levels USING (stock, run_id, draw_no)
    QUALIFY bool_and(b IS NOT NULL AND u IS NOT NULL) OVER (PARTITION BY stock, run_id, draw_no)
)
SELECT stock, model_year, count(*) AS n,
       quantile_cont(b, 0.05) AS b_q05, quantile_cont(b, 0.5) AS b_q50, quantile_cont(b, 0.95) AS b_q95,
       quantile_cont(u, 0.05) AS u_q05, quantile_cont(u, 0.5) AS u_q50, quantile_cont(u, 0.95) AS u_q95,
       CASE WHEN b_q50 < 0.4 THEN 'critical' WHEN b_q50 < 0.8 THEN 'cautious' ELSE 'healthy' END AS zone
FROM ratios
GROUP BY stock, model_year
