"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) vocabulary and seeded BPE-dropout."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from shoalmark.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
    ranges,
    mix_hash64,
    sliced,
    chunk_ranges_by_size,
    select_valid_texts,
)
from shoalmark.llm.piece_merges import NO_SYMBOL, MergeTable

SPACE_MARK = "\u2581"
BATCH_BYTES = 1 << 20
# Approximate number of characters per merge call. Longer texts are split at a space between two words.
STRETCH = 1 << 16
WORD_GAP_PATTERN = re.compile("(?<=[^ ]) (?=[^ ])")
# Placeholder for an out-of-vocabulary character until byte fallback is applied.
UNKNOWN = -2


class PieceCodec:
    """Codec for a BPE vocabulary with byte fallback whose only normalisation is adding a leading space.

    Without dropout the ids match SentencePiece's, with one exception: a literal space marker (U+2581) in
    the input is encoded as bytes, since it would otherwise decode to a space.
    """

    def __init__(self, vocab_path: str | Path):
        model = SentencePieceProcessor(model_file=str(vocab_path))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        if model.unk_id() in self.byte_ids or model.normalize(
            "\ufb01  A\n"
        ) != " \ufb01  A\n".replace(" ", SPACE_MARK):
            raise ValueError(
                f"{vocab_path} cannot encode losslessly: it lacks byte fallback or normalises its input"
            )

        all_ids = range(model.vocab_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if any(" " in piece.lstrip(" ") for piece in piece_to_id):
            raise ValueError(f"{vocab_path} has pieces that span several words")
        self.merges = MergeTable(
            piece_to_id, [model.get_score(piece_id) for piece_id in all_ids]
        )

        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_to_id) + 2, UNKNOWN, np.int32)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes.update(
            (piece_id, bytes([value]))
            for value, piece_id in enumerate(self.byte_ids.tolist())
        )
        self.spellings = pa.array(
            [*(id_to_bytes.get(piece_id, b"") for piece_id in all_ids), b""],
            pa.binary(),
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as token ids. The text's 64-bit key determines which merges are dropped."""
        row_indices, starts, parts = zip(
            *(
                (row, *part)
                for row, text in enumerate(texts.to_pylist())
                for part in _split_text(text)
            )
        )
        part_keys = keys[list(row_indices)] + starts
        lengths = np.array(list(map(len, parts)))
        ids = pa.concat_arrays(
            self._encode_parts(
                parts[start:end], lengths[start:end], part_keys[start:end], dropout
            )
            for start, end in chunk_ranges_by_size(lengths, STRETCH)
        )
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[
                np.searchsorted(row_indices, np.arange(len(texts) + 1))
            ],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes, ignoring null, control and out-of-range ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_index = len(self.spellings) - 1
        data, offsets = to_byte_buffer(
            self.spellings.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < empty_index), flat_ids, empty_index
                )
            )
        )
        texts = to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _encode_parts(
        self,
        parts: Sequence[str],
        lengths: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> pa.Array:
        # Concatenate the parts, prefixing each with a separator and, if it is non-empty, a space.
        sizes = np.append(lengths + 1 + (lengths > 0), 1)
        part_offsets = sizes_to_offsets(sizes)[:-1]
        concatenated = "".join(f"\0 {part}" if part else "\0" for part in parts) + "\0"
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        symbols = self.character_ids.take(code_points, mode="clip")
        symbols[part_offsets] = NO_SYMBOL

        position_keys = mix_hash64(ranges(np.append(keys, 0), sizes).view(np.uint64))
        symbols = self.merges.merge(symbols, position_keys, dropout)
        positions = np.flatnonzero(symbols != NO_SYMBOL)
        ids, id_offsets = self._spell_unknown(
            symbols[positions], code_points[positions]
        )
        return to_list_array(
            ids.astype(np.int32), id_offsets[np.searchsorted(positions, part_offsets)]
        )

    def _spell_unknown(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unknown_indices = np.flatnonzero(symbols == UNKNOWN)
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[unknown_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown_indices], "right"
        )
        utf8_bytes = code_points[unknown_indices].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols, token_counts)
        ids[ids == UNKNOWN] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, sizes_to_offsets(token_counts)


def encode_documents(
    documents: DataFrame, vocab_path: str | Path, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode each input row, returning ``doc_id``, token ``ids`` and a ``lossless`` flag from a round-trip check.

    Each candidate merge is dropped with probability ``dropout``, based on a hash of the seed, ``doc_id``,
    position and piece. A different seed (e.g. one per epoch) gives different segmentations, while task
    retries and duplicate rows give identical ones. Null and empty texts produce no ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie from 0 to 1")
    codec = PieceCodec(vocab_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            ids = codec.encode(batch["text"], batch["key"].to_numpy(), dropout)
            lossless = pc.equal(codec.decode(ids), batch["text"].cast(pa.binary()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    keyed_documents = select_valid_texts(documents).withColumn(
        "key", xxhash64(lit(seed), "doc_id")
    )
    return keyed_documents.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_documents(encoded: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null lists decode to empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = PieceCodec(vocab_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    valid_documents = encoded.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "ids"
    )
    decoded = valid_documents.mapInArrow(decode_batches, "doc_id long, text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _split_text(text: str) -> Iterator[tuple[int, str]]:
    """Yield each part's start offset and text. The space at a split is dropped, as every part gets a leading space."""
    start = 0
    while separator := WORD_GAP_PATTERN.search(text, start + STRETCH):
        yield start, text[start : separator.start()]
        start = separator.end()
    yield start, text[start:]
