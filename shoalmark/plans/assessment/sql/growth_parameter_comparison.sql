-- Quantile boxes of the growth parameters, with the stocks ranked by median.
SELECT *, row_number() OVER (PARTITION BY quantity ORDER BY round(q50, 6), stock)::INT AS rank
FROM (
    SELECT quantity, stock, count(*) AS n, quantile_cont(estimate, 0.05) AS q05, quantile_cont(estimate, 0.25) AS q25,
           quantile_cont(estimate, 0.5) AS q50, quantile_cont(estimate, 0.75) AS q75,
           quantile_cont(estimate, 0.95) AS q95
    FROM posterior_draws
    WHERE quantity IN ('linf', 'k', 't0') AND isfinite(estimate)
    GROUP BY ALL
)
