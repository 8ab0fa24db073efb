"""Remove long passages that occur more than once in a corpus, using sharded suffix arrays.

Identical text windows must land in the same shard, so windows are partitioned by their *anchor* (minimizer):
the smallest hash among their fixed-length substrings, which depends only on the window's bytes.
Consecutive windows with the same anchor form a *segment*. A segment with a unique anchor cannot contain
a repeat, so its content is not shuffled to a shard; identical segments are shuffled once, with a count.
Window hashes only partition and prune: equality is verified with the shard's longest common prefix (LCP) array.
A word-level search follows the same steps with words instead of bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from shoalmark.llm.batches import (
    sizes_to_offsets,
    ranges,
    find_run_starts,
    sliced,
    chunk_ranges_by_size,
    select_valid_texts,
)
from shoalmark.llm.suffix_arrays import build_plcp_array, build_suffix_array
from shoalmark.llm.text_units import ByteUnits, WordUnits
from shoalmark.operators.joins import prepare_for_skew_join
from shoalmark.sources import Saver, materialize, shuffles_released, working_tables

SCAN_BYTES = 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SPAN_DDL = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and sharding settings. Only ``window`` affects the result.

    Each suffix array covers about ``shard_bytes``. A skewed anchor with more than ``crowd`` distinct segments,
    typical of boilerplate, is split further by a longer anchor, and finally by the full window.
    """

    window: int = 400
    shard_bytes: int = 1 << 19
    crowd: int = 2048

    units: ClassVar[type[ByteUnits]] = ByteUnits
    shortest_anchor: ClassVar[int] = 48

    def anchor_lengths(self) -> list[int]:
        """Return the anchor length for each successive split."""
        min_length = min(self.shortest_anchor, (self.window + 1) // 2)
        return sorted({min_length, self.window - self.window // 16, self.window})


@dataclass(frozen=True)
class WordRepeatSearchConfig(RepeatSearchConfig):
    """Search settings with ``window`` measured in words. Whitespace differences between words are ignored.

    A window covers the bytes from the start of its first word to the end of its last.
    """

    window: int = 51

    units = WordUnits
    shortest_anchor = 8

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError(f"A passage has two words or more, not {self.window}")


def remove_repeated_spans(
    documents: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    mark: RepeatSearchConfig | None = None,
) -> DataFrame:
    """Remove every byte covered by a window of UTF-8 text that also occurs elsewhere in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets
    with exclusive ends, and the ``kept`` bytes, which may start or end mid-character. All occurrences
    are removed, including those that overlap or are in the same document. Matches never cross documents.
    Texts shorter than the window, including null and empty ones, are left intact. Duplicate rows count as
    repeats, and each distinct text for an id is treated as a separate document.

    The optional ``mark`` search removes nothing: the maximal spans it finds in the input are added as ``marked``.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("version"))
    contents = select_valid_texts(documents).select(
        doc_key.alias("id"), col("text").cast("binary").alias("content")
    )
    with_spans = contents.join(_find_document_spans(contents, search), "id", "left")
    schema = f"doc_id long, n_bytes long, spans {SPAN_DDL}, kept binary"
    if mark:
        with_spans = with_spans.join(
            _find_document_spans(contents, mark).withColumnRenamed("spans", "marked"),
            "id",
            "left",
        )
        schema += f", marked {SPAN_DDL}"
    return (
        with_spans.withColumn("doc_id", col("id.doc_id"))
        .drop("id")
        .mapInArrow(_remove_spans, schema)
    )


def _find_document_spans(contents: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` of repeated windows for each ``id`` that has any."""
    spark = contents.sparkSession
    passages = contents.withColumn("copies", lit(1).cast("long"))
    with shuffles_released(spark), working_tables(spark) as save:
        spans = _find_repeated_spans(passages, search, search.anchor_lengths(), save)
        sorted_spans = sort_array(collect_list(struct("start", "end")))
        return materialize(spans.groupBy("id").agg(sorted_spans.alias("spans")))


def _find_repeated_spans(
    passages: DataFrame,
    search: RepeatSearchConfig,
    anchor_lengths: list[int],
    save: Saver,
) -> DataFrame:
    """Find the spans (``id``, ``start``, ``end``) of repeated windows in passages that each occur ``copies`` times."""
    anchor_length, *remaining_lengths = anchor_lengths
    candidates = save(_find_candidate_segments(passages, search, anchor_length, save))
    distinct_segments = save(_deduplicate_segments(candidates, passages))

    skewed_anchors = save(
        distinct_segments.groupBy("anchor").count().filter(col("count") > search.crowd)
    )
    if remaining_lengths and skewed_anchors.count():
        skewed_segments = save(
            distinct_segments.join(skewed_anchors, "anchor", "left_semi").drop("anchor")
        )
        spans = _search_shards(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti"), search
        ).unionByName(
            _find_repeated_spans(skewed_segments, search, remaining_lengths, save)
        )
    else:
        spans = _search_shards(distinct_segments, search)
    return candidates.join(spans.withColumnRenamed("id", "digest"), "digest").select(
        "id",
        (col("offset") + col("start")).alias("start"),
        (col("offset") + col("end")).alias("end"),
    )


def _find_candidate_segments(
    passages: DataFrame, search: RepeatSearchConfig, anchor_length: int, save: Saver
) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""
    id_type = passages.schema["id"].dataType.simpleString()
    segments = save(
        passages.mapInArrow(
            partial(_split_into_segments, search=search, anchor_length=anchor_length),
            f"id {id_type}, offset int, size int, anchor long, occurrences long, digest binary, copies long",
        )
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    return segments.join(
        prepare_for_skew_join(repeated_anchors), "anchor", "left_semi"
    ).drop("occurrences")


def _deduplicate_segments(candidates: DataFrame, passages: DataFrame) -> DataFrame:
    """Return one passage row per distinct segment, with its bytes as ``content`` and its digest as ``id``."""
    locations = candidates.groupBy("digest", "anchor", "size").agg(
        F.min(struct("id", "offset")).alias("place"), F.sum("copies").alias("copies")
    )
    segments_by_passage = locations.groupBy("place.id").agg(
        collect_list(
            struct("digest", "anchor", "place.offset", "size", "copies")
        ).alias("wanted")
    )
    content = substring("content", col("offset") + 1, col("size"))
    return (
        passages.select("id", "content")
        .join(segments_by_passage, "id")
        .select("content", inline("wanted"))
        .select(col("digest").alias("id"), content.alias("content"), "copies", "anchor")
    )


def _search_shards(segments: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _group_into_shards(batches, search.shard_bytes):
            yield _find_repeats_in_shard(shard, search)

    # Suffix sorting costs far more per byte than a shuffle, so AQE must not coalesce the partitions by size.
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_anchor = segments.repartition(num_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    return by_anchor.mapInArrow(search_partition, "id binary, start long, end long")


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], search: RepeatSearchConfig, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "content", 64 * SCAN_BYTES):
        units = search.units(batch["content"])
        hashes, offsets = units.hashes(), units.offsets
        segment_arrays = [
            _compute_segments(
                hashes, units.bounds[start : end + 1], search.window, anchor_length
            )
            for start, end in chunk_ranges_by_size(np.diff(units.bounds), SCAN_BYTES)
        ]
        unit_starts, lengths, anchors, occurrences = np.concatenate(
            segment_arrays, axis=1
        )
        starts, ends = units.in_bytes(unit_starts, unit_starts + lengths)
        rows, view = np.searchsorted(offsets, starts, "right") - 1, units.data.data
        digests = [
            xxhash.xxh3_128_digest(view[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "id": batch["id"].take(rows),
                "offset": (starts - offsets[rows]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors,
                "occurrences": occurrences * batch["copies"].to_numpy()[rows],
                "digest": pa.array(digests, pa.binary()),
                "copies": batch["copies"].take(rows),
            }
        )


def _compute_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Compute the start, size, anchor and anchor occurrence count of each segment in consecutive passages.

    Passages are scanned in blocks that fit in the CPU cache, which also caps the segment size.
    """
    segment_arrays = [np.zeros((4, 0), np.int64)]
    # Windows that cross a passage boundary get their own segments, which are then dropped.
    breaks = np.concatenate([bounds, bounds - window + 1])
    for block_start in range(bounds[0], bounds[-1] - window + 1, 2 * SCAN_BYTES):
        hashes = _hash_substrings(
            data[
                block_start : min(block_start + 2 * SCAN_BYTES + window - 1, bounds[-1])
            ],
            anchor_length,
        )
        # Store the position in the low bits to distinguish separate occurrences of the same anchor.
        position_bits = np.uint64((2 * SCAN_BYTES + window).bit_length())
        packed_keys = (hashes >> position_bits << position_bits) | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(packed_keys, window - anchor_length + 1)

        block_breaks = (
            breaks[(breaks >= block_start) & (breaks < block_start + len(min_keys))]
            - block_start
        )
        run_starts = np.union1d(find_run_starts(min_keys), block_breaks)
        anchors = hashes[
            min_keys[run_starts] & ((np.uint64(1) << position_bits) - np.uint64(1))
        ].view(np.int64)
        first_runs = np.union1d(
            find_run_starts(anchors), np.searchsorted(run_starts, block_breaks)
        )
        starts = run_starts[first_runs] + block_start
        sizes = np.diff(run_starts[first_runs], append=len(min_keys)) + window - 1
        in_bounds = starts + sizes <= bounds[np.searchsorted(bounds, starts, "right")]
        segment_arrays.append(
            np.stack(
                [
                    starts,
                    sizes,
                    anchors[first_runs],
                    np.diff(first_runs, append=len(run_starts)),
                ]
            )[:, in_bounds]
        )
    return np.concatenate(segment_arrays, axis=1)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` units starting at each position, using prefix doubling."""
    hashes, current_length = data.astype(np.uint64), 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_BASE, current_length, 1 << 64))
            + hashes[step:]
        )
        current_length += step
    return hashes * np.uint64(HASH_BASE)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted segments into shards, keeping all segments for an anchor in the same shard."""
    pending: list[pa.RecordBatch] = []
    for batch in sliced(batches, "content", shard_bytes):
        last_anchor_start = find_run_starts(batch["anchor"].to_numpy())[-1]
        if last_anchor_start or (
            pending and pending[-1]["anchor"][-1] != batch["anchor"][0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_anchor_start)])
            pending = []
        pending.append(batch.slice(last_anchor_start))
    if pending:
        yield pa.concat_batches(pending)


def _find_repeats_in_shard(
    shard: pa.RecordBatch, search: RepeatSearchConfig
) -> pa.RecordBatch:
    """Find the spans covered by repeated windows in each segment.

    Every window in a segment with multiple copies is a repeat. Any other window can be one only if it
    shares its hash with another. Suffix sorting is expensive, so it runs only on these unresolved hash groups.
    """
    units = search.units(shard["content"])
    window = search.window
    text = units.symbols()
    bounds = units.bounds
    offsets = units.offsets
    window_counts = np.maximum(np.diff(bounds) - window + 1, 0)
    positions = ranges(bounds[:-1], window_counts)
    has_copies = np.repeat(shard["copies"].to_numpy() > 1, window_counts)
    _, group_ids, group_sizes = np.unique(
        _hash_substrings(text, window)[positions],
        return_inverse=True,
        return_counts=True,
    )
    needs_verification = (group_sizes > 1) & (
        np.bincount(group_ids[~has_copies], minlength=len(group_sizes)) > 0
    )

    is_repeated = np.zeros(len(text), bool)
    is_repeated[positions[has_copies]] = True
    is_repeated[
        _find_duplicate_windows(text, positions[needs_verification[group_ids]], window)
    ] = True

    run_bounds = np.union1d(find_run_starts(is_repeated), bounds)
    is_repeated_run = is_repeated[run_bounds[:-1]]
    starts, ends = units.in_bytes(
        run_bounds[:-1][is_repeated_run], run_bounds[1:][is_repeated_run] + window - 1
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "id": shard["id"].take(rows),
            "start": starts - offsets[rows],
            "end": ends - offsets[rows],
        }
    )


def _find_duplicate_windows(
    text: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Return the positions whose window equals the window at another of the given positions.

    Identical windows form runs in the suffix array with an LCP of at least the window length.
    The array covers only the text in the given windows, and suffixes starting at other positions get zero weight.
    """
    weights = np.zeros(len(text), np.int8)
    weights[positions] = 1
    covered_indices = ranges(
        positions, np.minimum(np.diff(positions, append=len(text)), window)
    )
    symbols = text[covered_indices]

    suffix_array = build_suffix_array(symbols)
    starts = covered_indices[suffix_array]
    group_bounds = np.append(
        np.flatnonzero(
            (build_plcp_array(symbols, suffix_array) < window)[suffix_array]
        ),
        len(suffix_array),
    )
    group_weights = np.diff(sizes_to_offsets(weights[starts])[group_bounds])
    return starts[
        np.repeat(group_weights > 1, np.diff(group_bounds)) & (weights[starts] > 0)
    ]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "content", 64 * SCAN_BYTES):
        contents = batch["content"].to_pylist()
        spans = [
            _merge_spans(doc_spans or []) for doc_spans in batch["spans"].to_pylist()
        ]
        cleaned_contents = [
            b"".join(
                content[end:start]
                for (_, end), (start, _) in pairwise(
                    [(0, 0), *doc_spans, (len(content), 0)]
                )
            )
            for content, doc_spans in zip(contents, spans)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(map(len, contents), pa.int64()),
            "spans": pa.array(spans, SPAN_TYPE),
            "kept": pa.array(cleaned_contents, pa.binary()),
        }
        if "marked" in batch.column_names:
            columns["marked"] = pa.array(
                [
                    _merge_spans(doc_spans or [])
                    for doc_spans in batch["marked"].to_pylist()
                ],
                SPAN_TYPE,
            )
        yield pa.record_batch(columns)


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged
