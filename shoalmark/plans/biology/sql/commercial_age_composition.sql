-- Yearly commercial proportions at age, weighted by trip catch and quarterly fishery catch.
-- uses: weighted_commercial_ages
SELECT * EXCLUDE (stock, gear) FROM weighted_commercial_ages WHERE stock = 'pooled'
