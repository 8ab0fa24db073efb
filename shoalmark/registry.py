"""Job registry and the entry point for running a job by name."""

from __future__ import annotations

import difflib
import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("shoalmark.plans", "shoalmark.streaming")

_jobs: dict[str, Job] = {}


class UnknownJobError(LookupError):
    """Raised when no job is registered under the requested name."""


def job(function: Job) -> Job:
    """Register a function with signature ``(spark, source, ...)`` as a job and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def find_job(name: str) -> Job:
    """Look up a job by name. If it is not found, raise ``UnknownJobError`` with any close matches."""
    jobs = get_all_jobs()
    if name not in jobs:
        matches = difflib.get_close_matches(name, jobs)
        raise UnknownJobError(
            f"Unknown job {name!r}"
            + (f"; did you mean {' or '.join(matches)}?" if matches else "")
        )
    return jobs[name]


def run_job(
    spark: SparkSession, name: str, source: str, **parameters: object
) -> DataFrame:
    """Run the named job on the tables in ``source``. Omitted parameters use the job's defaults."""
    return find_job(name)(spark, source, **parameters)
