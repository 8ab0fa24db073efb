"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many shingles as words, too many to shuffle as rows. Documents are therefore
hash-partitioned into *chunks*, each of which requests its shingle frequencies from a ``Census``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, pmod, xxhash64

from shoalmark.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
    ranges,
    find_run_starts,
    mix_hash64,
)
from shoalmark.llm.frequencies import REQUEST_SCHEMA, Census, unpack_totals

# Per-document overhead used when sizing chunks, so that empty documents are also spread across chunks.
ROW_BYTES = 64
VECTOR_SCHEMA = """
    doc_id long, shingles binary, weights binary, total double, shared double,
    rare array<struct<shingle: long, onward: float>>
"""


@dataclass(frozen=True)
class ShingleOccurrences:
    """Per-document shingle counts for one chunk, sorted by shingle."""

    doc_ids: np.ndarray
    rows: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray


def build_shingle_vectors(
    texts: DataFrame,
    shingle_size: int,
    chunk_bytes: int,
    min_shared_fraction: float = 0.0,
) -> DataFrame:
    """Return one row per document with its sorted 64-bit ``shingles`` and float32 ``weights``, both packed as binary.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_size`` words, even an empty one,
    yields one shingle. In a corpus of N documents, the weight is ``tf * (1 + log_N(N / df))``. Log base N gives
    a common shingle at least half the weight of a unique one: a large cluster of near-duplicates makes its
    own shingles common, so a steeper IDF would hide exactly those clusters.

    ``shared`` is the fraction of the ``total`` weight from shingles that also occur in other documents. Rows below
    ``min_shared_fraction`` are dropped. ``rare`` lists the shared shingles, rarest first, each with an ``onward``
    weight: the sum of its own weight and that of all later shared shingles. The list ends when that sum falls
    below ``min_shared_fraction`` of the total.
    """
    num_docs, total_bytes = texts.agg(
        count("*"), F.sum(octet_length("text") + ROW_BYTES)
    ).first()
    counter = Census(askers=max(1, math.ceil((total_bytes or 0) / chunk_bytes)))

    def request_frequencies(chunk: pa.Table) -> pa.Table:
        shingles = _count_occurrences(chunk, shingle_size).shingles
        starts = find_run_starts(shingles)
        return counter.ask(
            chunk["chunk"][0].as_py(),
            shingles[starts],
            np.diff(starts, append=len(shingles)),
        )

    def build_chunk_vectors(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        vectors = _build_weighted_vectors(
            _count_occurrences(chunk, shingle_size),
            chunk_responses,
            num_docs,
            min_shared_fraction,
        )
        return vectors.filter(pc.greater_equal(vectors["shared"], min_shared_fraction))

    # Both passes over the chunks reuse this shuffle.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = texts.withColumn(
        "chunk", pmod(xxhash64("doc_id"), counter.askers)
    ).repartition(num_partitions, "chunk")
    responses = counter.answer(
        chunks.groupBy("chunk").applyInArrow(request_frequencies, REQUEST_SCHEMA)
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(build_chunk_vectors, VECTOR_SCHEMA)
    )


def _build_weighted_vectors(
    occurrences: ShingleOccurrences,
    responses: pa.Table,
    num_docs: int,
    min_shared_fraction: float,
) -> pa.Table:
    chunk_doc_freqs = np.diff(
        find_run_starts(occurrences.shingles), append=len(occurrences.shingles)
    )
    doc_freqs = np.repeat(unpack_totals(responses), chunk_doc_freqs)
    weights = (
        occurrences.counts * (2 - np.log(doc_freqs) / math.log(max(num_docs, 2)))
    ).astype(np.float32)
    doc_order = np.argsort(
        occurrences.rows.astype(np.min_scalar_type(len(occurrences.doc_ids))),
        kind="stable",
    )
    offsets = sizes_to_offsets(np.bincount(occurrences.rows))
    total_weights = np.bincount(occurrences.rows, weights)
    return pa.table(
        {
            "doc_id": occurrences.doc_ids,
            "shingles": to_binary_array(occurrences.shingles[doc_order], offsets),
            "weights": to_binary_array(weights[doc_order], offsets),
            "total": total_weights,
            "shared": np.bincount(occurrences.rows, weights * (doc_freqs > 1))
            / total_weights,
            "rare": _select_rare_shingles(
                occurrences, doc_freqs, weights, min_shared_fraction * total_weights
            ),
        }
    )


def _select_rare_shingles(
    occurrences: ShingleOccurrences,
    doc_freqs: np.ndarray,
    weights: np.ndarray,
    min_weights: np.ndarray,
) -> pa.Array:
    # The sort is stable, so shingles with the same frequency stay in hash order in every document.
    shared_indices = np.flatnonzero(doc_freqs > 1)
    order = shared_indices[
        np.lexsort((doc_freqs[shared_indices], occurrences.rows[shared_indices]))
    ]
    rows = occurrences.rows[order]
    prefix_sums = np.cumsum(weights[order], dtype=np.float64)
    suffix_sums = (
        prefix_sums[np.cumsum(np.bincount(rows))[rows] - 1]
        - prefix_sums
        + weights[order]
    )
    is_selected = suffix_sums >= min_weights[rows]
    rounded_up = np.nextafter(
        suffix_sums[is_selected].astype(np.float32), np.float32(np.inf)
    )
    shingles = occurrences.shingles[order[is_selected]].view(np.int64)
    entries = pa.StructArray.from_arrays([shingles, rounded_up], ["shingle", "onward"])
    return to_list_array(
        entries,
        sizes_to_offsets(np.bincount(rows[is_selected], minlength=len(min_weights))),
    )


def _count_occurrences(chunk: pa.Table, shingle_size: int) -> ShingleOccurrences:
    # Both passes must pick the same text for an id, regardless of input row order.
    order = pc.sort_indices(
        chunk, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    doc_ids, first_indices = np.unique(
        chunk["doc_id"].to_numpy()[order], return_index=True
    )
    shingles, shingle_counts = _hash_shingles(
        chunk["text"].take(order[first_indices]), shingle_size
    )
    distinct_shingles, ranks = np.unique(shingles, return_inverse=True)
    packed_keys, counts = np.unique(
        (ranks << 32) | np.repeat(np.arange(len(shingle_counts)), shingle_counts),
        return_counts=True,
    )
    return ShingleOccurrences(
        doc_ids, packed_keys & 0xFFFFFFFF, distinct_shingles[packed_keys >> 32], counts
    )


def _hash_shingles(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the number of shingles per text."""
    word_lists = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.utf8_lower(texts.combine_chunks()))
    )
    word_counts = np.diff(word_lists.offsets.to_numpy())
    # Zero-pad short texts so that every text has at least one shingle.
    padded_sizes = np.maximum(word_counts, shingle_size)
    bounds = sizes_to_offsets(padded_sizes)
    word_hashes = np.zeros(bounds[-1], np.uint64)
    word_hashes[ranges(bounds[:-1], word_counts)] = _hash_words(word_lists.values)
    hashes = word_hashes
    for offset in range(1, shingle_size):
        hashes = mix_hash64(hashes[:-1]) + word_hashes[offset:]
    return (
        mix_hash64(hashes[ranges(bounds[:-1], padded_sizes - shingle_size + 1)]),
        padded_sizes - shingle_size + 1,
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte blocks, each salted with its distance from the word's end."""
    data, offsets = to_byte_buffer(words)
    block_counts = np.maximum((np.diff(offsets) + 7) // 8, 1)
    block_offsets = sizes_to_offsets(block_counts)
    starts = np.repeat(
        offsets[:-1] - 8 * block_offsets[:-1], block_counts
    ) + 8 * np.arange(block_offsets[-1])
    remaining = (np.repeat(offsets[1:], block_counts) - starts).astype(np.uint64)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    blocks = uint64_view[starts] << (
        np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
    )
    return np.add.reduceat(
        mix_hash64(blocks ^ mix_hash64(remaining)), block_offsets[:-1]
    )
