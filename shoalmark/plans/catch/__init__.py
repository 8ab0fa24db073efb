"""Commercial catch pipelines that transform raw logbooks and landing slips into event records and standard tables."""
