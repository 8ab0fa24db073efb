"""A persisted table of per-key aggregates, with exactly-once merging of incremental loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from shoalmark.sources.folders import Folder
from shoalmark.sources.workspace import MANIFEST_FILENAME, Workspace

# Compact a layer with all newer layers once their combined row count reaches this multiple of its own.
COMPACTION_RATIO = 3


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as *layers* of partial aggregates.

    ``combine`` maps each value column to its aggregate function. A merge appends the load's aggregates
    as a new layer, so its cost depends on the load size rather than on which keys it updates. A layer
    is compacted only once newer layers reach ``COMPACTION_RATIO`` times its size, which keeps both the
    layer count and write amplification logarithmic. A single manifest records the active layers and
    the last applied load, so an interrupted merge is never visible and is safe to retry.
    """

    workspace: Workspace
    name: str
    keys: Sequence[str]
    combine: Mapping[str, Callable[[str], Column]]

    def applied_loads(self) -> dict[int, object]:
        """Return a mapping from each applied load ID to its note."""
        return {
            manifest["last_load"]: manifest["note"]
            for _, manifest in self.workspace.versions(self.name)
        }

    def read(self) -> DataFrame | None:
        """Return the current table, or None if no load has been applied."""
        state = self._state()
        return (
            self._read(state["layers"], StructType.fromJson(state["schema"]))
            if state
            else None
        )

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded layers. They are safe to delete once no reader is using them."""
        written_folders = {
            folder
            for _, manifest in self.workspace.versions(self.name)
            for folder in manifest["written"]
        }
        return self._paths(
            sorted(written_folders - set(self._state().get("layers", ())))
        )

    def merge(self, load_id: int, df: DataFrame, note: object = None) -> None:
        """Upsert a load into the aggregates. Load IDs must increase; a repeated or earlier ID is skipped."""
        state = self._state()
        if state and load_id <= state["last_load"]:
            return
        version = self.workspace.new_version(self.name)
        aggregated_df = self._fold(df)
        new_layers = self._write(aggregated_df, version / "load")
        layers = {
            folder: n_rows
            for folder, n_rows in {**state.get("layers", {}), **new_layers}.items()
            if n_rows
        }
        if layers_to_compact := _select_layers_to_compact(layers):
            compacted = self._write(
                self._read(layers_to_compact, aggregated_df.schema),
                version / "compacted",
            )
            layers = {
                folder: n_rows
                for folder, n_rows in layers.items()
                if folder not in layers_to_compact
            } | compacted
            new_layers |= compacted
        metadata = {
            "layers": layers,
            "written": list(new_layers),
            "schema": aggregated_df.schema.jsonValue(),
        }
        version.write_json(
            MANIFEST_FILENAME, {"last_load": load_id, "note": note, **metadata}
        )

    def _state(self) -> dict:
        return next(
            (manifest for _, manifest in self.workspace.versions(self.name)), {}
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(agg_fn(column).alias(column) for column, agg_fn in self.combine.items())
        )

    def _write(self, df: DataFrame, folder: Folder) -> dict[str, int]:
        """Write a layer and return a mapping from its table-relative path to its row count."""
        df.write.parquet(folder.path)
        n_rows = (
            self.workspace.spark.read.schema(df.schema).parquet(folder.path).count()
        )
        return {
            folder.path.removeprefix(
                f"{(self.workspace.root / self.name).path}/"
            ): n_rows
        }

    def _paths(self, layers: Sequence[str]) -> list[str]:
        return [(self.workspace.root / self.name / folder).path for folder in layers]

    def _read(self, layers: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.workspace.spark
        if not layers:
            return spark.createDataFrame([], schema)
        df = spark.read.schema(schema).parquet(*self._paths(layers))
        return self._fold(df) if len(layers) > 1 else df


def _select_layers_to_compact(layers: Mapping[str, int]) -> list[str]:
    """Return the oldest layer that meets the compaction threshold, along with all newer layers."""
    folders = list(layers)
    row_counts = list(layers.values())
    eligible_indices = (
        i
        for i, n_rows in enumerate(row_counts)
        if sum(row_counts[i + 1 :]) >= COMPACTION_RATIO * n_rows
    )
    return folders[next(eligible_indices, len(folders)) :]
