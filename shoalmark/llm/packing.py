"""Pack tokenised documents into training sequences with little padding.

``tokenise_and_chunk`` splits documents into chunks, ``assign_chunks_to_sequences`` assigns them to sequences
using a plan fitted to the histogram of their exact lengths, and ``assemble_sequences`` concatenates their
token ids. Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    when,
)

from shoalmark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    ranges,
    sliced,
    select_valid_texts,
)
from shoalmark.llm.packing_plan import Combination, plan_packs
from shoalmark.llm.tokens import TextEncoder
from shoalmark.operators.joins import broadcast_if_small
from shoalmark.operators.ordering import add_row_number
from shoalmark.sources import materialize

BATCH_BYTES = 6 << 20
ID_BYTES = 4
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_pack",
    "first_position",
    "pack_tokens",
)


def tokenise_and_chunk(
    documents: DataFrame, vocab_path: str | Path, seq_len: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``seq_len`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each chunk. A null or
    empty text yields only ``end_id``. Duplicate rows are processed as separate documents.
    """
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(vocab_path).read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in sliced(batches, "text", BATCH_BYTES):
            encoder = encoder or TextEncoder(vocab_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype("<u4", copy=False), offsets[1:], end_id)
            doc_tokens = np.diff(offsets).astype(np.int64) + 1
            chunk_counts = -(-doc_tokens // seq_len)
            row_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            starts = ranges(np.zeros_like(chunk_counts), chunk_counts) * seq_len
            lengths = np.minimum(doc_tokens[row_indices] - starts, seq_len)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
                }
            )

    return select_valid_texts(documents).mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    seq_len: int,
    max_depth: int = 3,
    digest: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Assign each chunk from ``tokenise_and_chunk`` a zero-based ``sequence_id`` and a contiguous ``offset`` in it.

    The plan combines up to ``max_depth`` lengths into *packs*; for ``seq_len`` above 8,192, a depth of 2 keeps
    the plan small. The few underfilled packs are concatenated, and any chunk that then crosses a sequence
    boundary is split there, so only the last sequence has padding.

    Chunks of equal length are assigned in ``doc_id`` and ``start`` order, which makes the result deterministic.
    Other columns are passed through. ``digest`` replaces ``ids`` with a derived value, such as a checksum.
    """
    indexed_chunks = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            "_piece", monotonically_increasing_id()
        )
    )
    histogram = np.zeros(seq_len + 1, np.int64)
    for length, count in (
        indexed_chunks.groupBy("length").count().limit(seq_len + 1).collect()
    ):
        if length not in range(1, seq_len + 1):
            raise ValueError(f"Every piece must have a length from 1 to {seq_len}")
        histogram[length] = count

    plan = plan_packs(histogram, max_depth)
    # Each combination is either fitted or helps exhaust a length, which bounds the size of the broadcast slot table.
    slots = broadcast(chunks.sparkSession.createDataFrame(_build_slot_table(plan)))
    ranked = add_row_number(
        indexed_chunks.select("_piece", "doc_id", "start", "length"),
        ["length"],
        ["doc_id", "start"],
        "rank",
    )
    position = expr(
        "first_position + turn div per_pack * pack_tokens + turn % per_pack * length"
    )
    assignments = materialize(
        ranked.join(slots, "length")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .withColumn("turn", col("rank") - col("first_rank"))
        .withColumn("_position", position)
        .select(
            "_piece",
            "_position",
            (col("_position") % seq_len + col("length") > seq_len).alias("_crosses"),
        )
    )
    unsplit_chunks = indexed_chunks.withColumn("ids", digest(col("ids"))).join(
        assignments.filter("NOT _crosses"), "_piece"
    )
    underfilled_lengths = [
        length
        for combination in plan
        if sum(combination) < seq_len
        for length in combination
    ] or [0]
    split_candidates = indexed_chunks.filter(
        col("length").between(min(underfilled_lengths), max(underfilled_lengths))
    )
    chunks_to_split = split_candidates.join(
        broadcast_if_small(materialize(assignments.filter("_crosses"))), "_piece"
    )
    return (
        unsplit_chunks.unionByName(
            _split_at_sequence_boundary(chunks_to_split, seq_len).withColumn(
                "ids", digest(col("ids"))
            )
        )
        .withColumns(
            {
                "sequence_id": expr(f"_position div {seq_len:d}"),
                "offset": col("_position") % seq_len,
            }
        )
        .drop("_piece", "_position", "_crosses")
    )


def assemble_sequences(
    assigned_chunks: DataFrame, seq_len: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, chunk ``lengths`` for attention masks, and padded ``ids``.

    A sequence is padded to ``seq_len`` unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("filled")
    )
    pad_length = (
        when(bit_count("filled") == 1, 0).otherwise(seq_len - col("filled")).cast("int")
    )
    padding = substring(
        lit(np.full(seq_len, pad_id, "<u4").tobytes()), lit(1), ID_BYTES * pad_length
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("lengths"),
        concat(ids, padding).alias("ids"),
    )


def _build_slot_table(plan: dict[Combination, int]) -> pa.Table:
    """Build one row per combination and length, with its chunk rank range and position in the concatenated packs."""
    slots = []
    assigned_counts = Counter()
    pack_offset = 0
    for combination, repeats in plan.items():
        position = pack_offset
        for length, count in Counter(combination).items():
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + repeats * count,
                    count,
                    position,
                    sum(combination),
                )
            )
            assigned_counts[length] += repeats * count
            position += length * count
        pack_offset += repeats * sum(combination)
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T), SLOT_COLUMNS
    )


def _split_at_sequence_boundary(chunks: DataFrame, seq_len: int) -> DataFrame:
    """Split each chunk into two rows: the part that ends one sequence and the part that starts the next."""
    head_length = seq_len - col("_position") % seq_len
    split_offset = col("_skipped")
    length = when(split_offset == 0, head_length).otherwise(col("length") - head_length)
    shifted_columns = {
        name: col(name) + split_offset for name in ("start", "_position")
    }
    ids = substring("ids", ID_BYTES * split_offset + 1, ID_BYTES * length)
    exploded = chunks.withColumn("_skipped", explode(array(lit(0), head_length)))
    return exploded.withColumns({**shifted_columns, "length": length, "ids": ids}).drop(
        "_skipped"
    )
