"""Versioned storage for a job's tables and reports.

Each write goes to a new version directory, such as ``NAME/v00001``, and is committed by adding a manifest.
Nothing is overwritten or deleted. A directory without a manifest is an incomplete write and is ignored,
so a job can safely resume after an interruption.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoalmark.sources.folders import Folder
from shoalmark.sources.scratch import get_checkpoint_folder
from shoalmark.sources.tables import CSV_OPTIONS

log = logging.getLogger(__name__)

MANIFEST_FILENAME = "_manifest.json"
MAX_CONCURRENT_WRITES = 8
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

Result = TypeVar("Result")


@dataclass(frozen=True)
class Report:
    """A human-readable CSV summary, sorted by ``order`` and partitioned by the ``sections`` columns."""

    name: str
    frame: DataFrame
    order: Sequence[Column | str]
    sections: Sequence[str] = ()


class Workspace:
    """A store for tables and CSV reports under ``root``, which defaults to a new checkpoint subdirectory.

    If ``refresh`` is set, stages are rebuilt even when a saved result could be reused.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, refresh: bool = False
    ):
        self.spark = spark
        self.refresh = refresh
        self.root = (
            Folder(spark, root)
            if root
            else get_checkpoint_folder(spark) / f"shoalmark-run-{uuid.uuid4().hex}"
        )

    def child(self, name: str) -> Workspace:
        """Return a workspace rooted in a subdirectory of this one."""
        return Workspace(self.spark, (self.root / name).path, self.refresh)

    def save(
        self,
        name: str,
        df: DataFrame,
        settings: Mapping | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a new table version along with the settings that produced it, and read it back."""
        version = self.new_version(name)
        df.write.partitionBy(*partition_by).parquet(version.path)
        manifest = {
            "schema": df.schema.jsonValue(),
            "settings": _normalise_settings(settings),
        }
        version.write_json(MANIFEST_FILENAME, manifest)
        log.info("Saved table %s", version.path)
        return self._read(version, manifest)

    def saved(self, name: str, settings: Mapping | None = None) -> DataFrame | None:
        """Return the latest committed version of a table that matches ``settings`` (if given), or None."""
        latest = self._newest(name, settings)
        return None if latest is None else self._read(*latest)

    def history(self, name: str) -> list[tuple[DataFrame, dict]]:
        """Return every committed version of a table with the settings that produced it, oldest first."""
        oldest_first = reversed(list(self.versions(name)))
        return [
            (self._read(version, manifest), manifest["settings"])
            for version, manifest in oldest_first
        ]

    def edition(self, name: str, settings: Mapping) -> str:
        """Return a saved stage's version ID. Downstream stages include it in their settings to detect a refresh."""
        version, _ = self._newest(name, settings)
        return version.path.removeprefix(f"{self.root.path}/")

    def stage(
        self, name: str, build_fn: Callable[[], DataFrame], settings: Mapping
    ) -> DataFrame:
        """Reuse the table saved with these settings, or build and save it."""
        saved_df = None if self.refresh else self.saved(name, settings)
        if saved_df is None:
            return self.save(name, build_fn(), settings)
        log.info("Reusing saved table %s", name)
        return saved_df

    def export(self, name: str, df: DataFrame, sections: Sequence[str] = ()) -> None:
        """Write a table of any size as CSV files, in parallel."""
        version = self.new_version(f"{name}.csv")
        writer = df.write.options(**CSV_OPTIONS, timestampNTZFormat=CSV_TIME_FORMAT)
        writer.partitionBy(*sections).csv(version.path)
        version.write_json(MANIFEST_FILENAME, {"columns": df.columns})
        log.info("Wrote report %s", version.path)

    def report(self, *reports: Report) -> None:
        """Write summary tables as sorted CSV. They are small, so their jobs run concurrently."""
        self.concurrently(partial(self._write_report, report) for report in reports)

    def publish(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str],
        sections: Sequence[str] = (),
    ) -> DataFrame:
        """Save a summary table, export it as a CSV report, and return the saved table."""
        saved_df = self.save(name, df)
        self._write_report(Report(name, saved_df, order_by, sections))
        return saved_df

    def record(self, name: str, settings: Mapping) -> None:
        """Record a run's settings alongside its results."""
        self.new_version(name).write_json(
            MANIFEST_FILENAME, {"settings": _normalise_settings(settings)}
        )

    def concurrently(self, steps: Iterable[Callable[[], Result]]) -> list[Result]:
        """Run independent steps concurrently in the caller's job group and return their results."""
        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
            return [future.result() for future in futures]

    def versions(self, name: str) -> Iterator[tuple[Folder, dict]]:
        """Yield the folder and manifest of each committed version of an output, newest first."""
        for number in sorted(self._version_numbers(name), reverse=True):
            version = self.root / name / f"v{number:05d}"
            manifest = version.read_json(MANIFEST_FILENAME)
            if manifest is not None:
                yield version, manifest

    def new_version(self, name: str) -> Folder:
        """Return the folder for an output's next version. Each output supports only one writer at a time."""
        return (
            self.root / name / f"v{max(self._version_numbers(name), default=0) + 1:05d}"
        )

    def _newest(
        self, name: str, settings: Mapping | None
    ) -> tuple[Folder, dict] | None:
        for version, manifest in self.versions(name):
            if settings is None or manifest["settings"] == _normalise_settings(
                settings
            ):
                return version, manifest
        return None

    def _version_numbers(self, name: str) -> list[int]:
        return [
            int(entry[1:])
            for entry in (self.root / name).names()
            if re.fullmatch(r"v\d+", entry)
        ]

    def _read(self, version: Folder, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        return (
            self.spark.read.schema(schema).parquet(version.path).select(*schema.names)
        )

    def _write_report(self, report: Report) -> None:
        if report.sections:
            partitioned_df = report.frame.repartition(
                MAX_CONCURRENT_WRITES, *report.sections
            )
            sorted_df = partitioned_df.sortWithinPartitions(
                *report.sections, *report.order
            )
        else:
            sorted_df = report.frame.orderBy(*report.order)
        self.export(report.name, sorted_df, report.sections)


def _normalise_settings(settings: Mapping | None) -> dict:
    """Round-trip settings through JSON so that saved and requested settings compare equal."""
    return json.loads(json.dumps(dict(settings or {}), default=str))
