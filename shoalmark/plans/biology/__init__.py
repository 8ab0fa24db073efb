"""Analyses of biological samples: fish age, length, growth and maturity, and the otoliths used for ageing."""
