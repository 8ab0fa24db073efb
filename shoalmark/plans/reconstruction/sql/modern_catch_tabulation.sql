-- Tonnes of the logs and the slips by year, major area, fishery and category.
-- uses: tabulated_sources
FROM tabulated_sources WHERE source IN ('logs', 'slips')
