-- The logs and the slips after unknown areas and fisheries are spread.
-- uses: allocated_sources
FROM allocated_sources WHERE source IN ('logs', 'slips')
