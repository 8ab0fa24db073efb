-- The median and 90% interval of every quantity after burn-in.
SELECT stock, quantity, coalesce(model_year, 0) AS model_year, count(DISTINCT run_id) AS n_runs, count(value) AS n,
       count(*) - count(value) AS n_bad,
       quantile_cont(value, 0.05) AS q05, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.95) AS q95
FROM (SELECT *, CASE WHEN isfinite(estimate) THEN estimate END AS value FROM posterior_draws)
WHERE draw_no > 200 AND draw_no <= 1200
GROUP BY 1, 2, 3
