"""Handing documents to tasks, and reading Arrow batches as flat numpy arrays there."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_valid_texts(documents: DataFrame, *others: Column | str) -> DataFrame:
    """The ``doc_id``, ``text`` and ``others`` of the rows with an id. Null texts are made empty, broken ones valid."""
    identified = documents.filter(col("doc_id").isNotNull())
    text = coalesce(make_valid_utf8("text"), lit(""))
    return identified.select(col("doc_id").cast("long"), text.alias("text"), *others)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a list of items into index ranges whose sizes add up to ``limit`` plus one item at most."""
    starts = np.cumsum(sizes) - sizes
    return pairwise([*find_run_starts(starts // limit).tolist(), len(sizes)])


def sliced(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``limit`` bytes of a text column, which bounds the arrays derived from it."""
    for batch in batches:
        for first, end in chunk_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(first, end - first)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and the offsets at which its values start and end."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    values = np.ascontiguousarray(values)
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * item_bytes),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A list column whose rows are ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of the given sizes start when laid end to end, followed by their total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The index of the first value of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given sizes, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers one to one, so that every output bit depends on every input bit."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
