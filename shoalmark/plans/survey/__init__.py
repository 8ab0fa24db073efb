"""Research survey jobs: trawl biomass estimates, longline stations, and net sensors."""
