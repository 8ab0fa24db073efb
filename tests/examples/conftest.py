"""Fixture for running a job by name on input tables defined inline in a test."""

import inspect

import pytest

from shoalmark.registry import find_job
from tests.rows import SPECIES
from tests.support import collect_records, write_source


@pytest.fixture
def run(spark, tmp_path, configure):
    """Add tables to the test's source, run a job, and return its rows as sorted tuples rounded to six decimals."""
    configure({"spark.sql.shuffle.partitions": "2"})
    write_source(tmp_path / "in", species_codes=SPECIES)

    def run_job(job_name, **tables):
        job = find_job(job_name)
        job_kwargs = (
            {"out": str(tmp_path)} if "out" in inspect.signature(job).parameters else {}
        )
        rows = collect_records(
            job(spark, write_source(tmp_path / "in", **tables), **job_kwargs)
        )
        rounded = (
            tuple(round(v, 6) if isinstance(v, float) else v for v in row.values())
            for row in rows
        )
        return sorted(
            rounded, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job
