"""Example-based tests that run each job on a few synthetic rows and check against hand-calculated results."""
