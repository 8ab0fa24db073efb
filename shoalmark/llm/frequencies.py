"""Compute corpus-wide hash frequencies when there are too many hashes to shuffle as individual rows.

Each requester (``asker``) has a bounded, sorted list of hashes with local counts. It sends each reducer
(``counter``) one packed request for that reducer's hash range and receives the totals in the same order.
When there are so many requesters that requests would shrink to single hashes, intermediate combiners
(``relay``) merge and forward them, as in a tree aggregation. Each UDF call processes roughly one
requester's worth of hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoalmark.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    find_run_starts,
    mix_hash64,
)

# Hashes are serialized losslessly in two parts. The high bytes vary little in a sorted list and are compressed like counts.
LOW_BYTES = 6
LOW_BITS = np.uint64(8 * LOW_BYTES)

REQUEST_SCHEMA = "asker long, counter long, lows binary, tops binary, counts binary"
RESPONSE_SCHEMA = "asker long, counter long, totals binary"


@dataclass(frozen=True)
class Census:
    """Distributed hash count across ``askers`` requesters, each sending at most ``fan_out`` requests."""

    askers: int
    fan_out: int = 16_384

    def ask(
        self, requester_id: int, hashes: np.ndarray, counts: np.ndarray, within: int = 0
    ) -> pa.Table:
        """Range-partition ascending, distinct hashes into requests. Combiners pass their reducer id as ``within``."""
        num_reducers = min(self.askers, self.fan_out)
        reducer_ids = (
            (hashes >> np.uint64(32)) * np.uint64(num_reducers) >> np.uint64(32)
        ).astype(np.int64)
        offsets = np.append(find_run_starts(reducer_ids), len(reducer_ids))
        return pa.table(
            {
                "asker": np.full(len(offsets) - 1, requester_id),
                "counter": within * num_reducers + reducer_ids[offsets[:-1]],
                "lows": to_binary_array(
                    hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :LOW_BYTES],
                    offsets,
                ),
                "tops": _compress_counts(hashes >> LOW_BITS, offsets),
                "counts": _compress_counts(counts, offsets),
            }
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response per request. Group the responses by ``asker`` and decode them with ``unpack_totals``."""

        def aggregate_counts(request_group: pa.Table) -> pa.Table:
            _, counts, inverse = self._merge(request_group)
            return self._reply(request_group, counts[inverse])

        if self.askers <= self.fan_out:
            return requests.groupBy("counter").applyInArrow(
                aggregate_counts, RESPONSE_SCHEMA
            )
        next_level = Census(math.ceil(self.askers / self.fan_out), self.fan_out)

        def forward_requests(request_group: pa.Table) -> pa.Table:
            hashes, counts, _ = self._merge(request_group)
            return next_level.ask(
                request_group["relay"][0].as_py(),
                hashes,
                counts,
                within=request_group["counter"][0].as_py(),
            )

        def route_responses(
            request_group: pa.Table, response_group: pa.Table
        ) -> pa.Table:
            *_, inverse = self._merge(request_group)
            return self._reply(request_group, unpack_totals(response_group)[inverse])

        combiner_id = (
            col("counter") * next_level.askers + col("asker") % next_level.askers
        )
        by_combiner = requests.withColumn("relay", combiner_id).groupBy("relay")
        responses = next_level.answer(
            by_combiner.applyInArrow(forward_requests, REQUEST_SCHEMA)
        )
        return by_combiner.cogroup(responses.groupBy("asker")).applyInArrow(
            route_responses, RESPONSE_SCHEMA
        )

    def _merge(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rehash the requested keys and return the distinct hashes, their summed counts and the inverse index."""
        high_bits = _decompress_counts(requests["tops"]).astype(np.uint64) << LOW_BITS
        low_bytes = np.zeros((len(high_bits), 8), np.uint8)
        low_bytes[:, :LOW_BYTES] = to_byte_buffer(requests["lows"])[0].reshape(
            -1, LOW_BYTES
        )
        hashes, inverse = np.unique(
            mix_hash64(high_bits | low_bytes.view("<u8").ravel()), return_inverse=True
        )
        return (
            hashes,
            np.bincount(inverse, _decompress_counts(requests["counts"])),
            inverse,
        )

    def _reply(self, requests: pa.Table, totals: np.ndarray) -> pa.Table:
        offsets = to_byte_buffer(requests["lows"])[1] // LOW_BYTES
        return requests.select(["asker", "counter"]).append_column(
            "totals", _compress_counts(totals, offsets)
        )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode the totals for all of one requester's hashes, in request order."""
    return _decompress_counts(responses.sort_by("counter")["totals"])


def _compress_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Clamp counts to the uint32 maximum and compress each slice. Most counts are 1, so they compress very well."""
    counts = np.minimum(counts, 2**32 - 1).astype("<u4")
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [
            compressor.compress(counts[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def _decompress_counts(compressed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())),
        "<u4",
    )
