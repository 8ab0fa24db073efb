"""Flatten a text column into a sequence of bytes or words, so searches can run at either granularity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoalmark.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    ranges,
    mix_hash64,
)


class ByteUnits:
    """Concatenated texts with one unit per byte. Text boundaries are in ``offsets`` (bytes) and ``bounds`` (units)."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_byte_buffer(texts)
        self.bounds = self.offsets

    def hashes(self) -> np.ndarray:
        """Return a hash of each unit. Hashes are stable across batches but may collide."""
        return self.data

    def symbols(self) -> np.ndarray:
        """Return a small integer code for each unit. Codes are collision-free within this batch."""
        return self.data

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to byte ranges. Ends are exclusive."""
        return starts, ends


class WordUnits(ByteUnits):
    """Concatenated texts with one unit per word. Words are split on ASCII whitespace and never span texts."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        # Read words in eight-byte chunks. The left shift discards bytes past the end of a word.
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets = np.repeat(self.starts, chunk_counts) + 8 * ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining = (np.repeat(self.ends, chunk_counts) - offsets).astype(np.uint64)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[offsets] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return np.add.reduceat(
            mix_hash64(chunks ^ mix_hash64(remaining)),
            sizes_to_offsets(chunk_counts)[:-1],
        )

    def symbols(self) -> np.ndarray:
        words = to_binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy()

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]
