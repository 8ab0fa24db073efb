-- Yearly commercial proportions at age for each stock and fleet.
-- uses: weighted_commercial_ages
FROM weighted_commercial_ages WHERE stock NOT IN ('pooled', 'UNK')
