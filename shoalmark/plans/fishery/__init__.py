"""Fleet and fishing effort analysis: catch rates, discard ratios, trips and fishing grounds."""
