"""Analyses, organised by subject.

Each analysis is exposed both as a DataFrame transformation and as a job with the signature
(spark, source, ...) that loads the inputs, applies the transformation and writes the tables and reports.
"""
