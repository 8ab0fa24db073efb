"""SentencePiece's byte-pair encoding (BPE) merge algorithm, with seeded BPE-dropout (Provilkov et al., 2020).

Each word has a priority queue of the adjacent symbol pairs that form a piece. The highest-scoring pair
(leftmost on ties) is popped and merged, unless a keyed hash selects it for dropout. Each merge enqueues
the two new pairs it creates. Symbols are piece ids; negative symbols are never merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from shoalmark.llm.batches import mix_hash64

NO_SYMBOL = -1
NO_MERGE_PRIORITY = np.iinfo(np.int64).max
# Maximum word length for the vectorised path, which does one merge per word per pass. Longer words would stall the batch.
LONGEST_IN_STEP = 256


class MergeTable:
    """BPE merge rules, mapping pairs of pieces to their merged piece and its priority."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self.size = len(scores)
        self.merged = {
            self._pair(ids[piece[:split]], ids[piece[split:]]): merged_id
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.pairs = pd.Index(np.fromiter(self.merged, np.int64))
        self.results = np.array([*self.merged.values(), NO_SYMBOL])
        ranks = np.unique(-np.asarray(scores), return_inverse=True)[1].astype(np.int64)
        self.priorities = np.append(ranks << 32, NO_MERGE_PRIORITY)
        self.salts = mix_hash64(
            np.arange(1, self.size + 1, dtype=np.uint64)
        ) | np.uint64(1)
        char_bigrams = {
            (piece[i], piece[i + 1]) for piece in ids for i in range(len(piece) - 1)
        }
        self.neighbours = pd.Index(
            [
                self._pair(ids[a], ids[b])
                for a, b in char_bigrams
                if a in ids and b in ids
            ]
        )

    def merge(
        self, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Apply BPE merges to an array of character symbols that starts and ends with ``NO_SYMBOL``.

        Each piece is returned at the position of its first character, with ``NO_SYMBOL`` at its other positions.
        Whether a merge is dropped depends only on the key at its position and the piece it would produce.
        """
        symbols = symbols.astype(np.int64)
        dropout_threshold = round(dropout * 2**32)
        # Two characters that are not adjacent in any piece can never merge, so they mark a word boundary.
        boundaries = (
            np.flatnonzero(
                self.neighbours.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
            )
            + 1
        )
        word_spans = np.column_stack([boundaries[:-1], boundaries[1:]])
        lengths = np.diff(boundaries)
        self._merge_in_step(
            symbols,
            word_spans[(lengths > 1) & (lengths <= LONGEST_IN_STEP)],
            keys,
            dropout_threshold,
        )
        for start, end in word_spans[lengths > LONGEST_IN_STEP]:
            symbols[start:end] = self.merge_word(
                symbols[start:end].tolist(), keys[start:end].tolist(), dropout_threshold
            )
        return symbols

    def merge_word(
        self, symbols: list[int], keys: list[int], dropout_threshold: int
    ) -> list[int]:
        """Apply BPE merges to a single word of any length using a heap."""
        symbols = [*symbols, NO_SYMBOL]
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        heap: list[tuple[int, int]] = []

        def lookup_merge(left: int) -> int | None:
            return (
                None
                if left < 0
                else self.merged.get(
                    self._pair(symbols[left], symbols[next_index[left]])
                )
            )

        def enqueue_merge(left: int) -> None:
            if (piece_id := lookup_merge(left)) is not None:
                heapq.heappush(heap, (int(self.priorities[piece_id]) | left, piece_id))

        for position in range(len(symbols) - 1):
            enqueue_merge(position)
        while heap:
            priority, piece_id = heapq.heappop(heap)
            left = priority & 0xFFFFFFFF
            if (
                lookup_merge(left) == piece_id
                and (keys[left] * int(self.salts[piece_id]) % 2**64) >> 32
                >= dropout_threshold
            ):
                right = next_index[left]
                symbols[left], symbols[right] = piece_id, NO_SYMBOL
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                enqueue_merge(prev_index[left])
                enqueue_merge(left)
        return symbols[:-1]

    def _merge_in_step(
        self,
        symbols: np.ndarray,
        word_spans: np.ndarray,
        keys: np.ndarray,
        dropout_threshold: int,
    ) -> None:
        """Merge all words in place, popping one candidate per word per pass. Candidates are indexed by their left position."""
        positions = np.arange(len(symbols))
        next_index = positions + 1
        prev_index = positions - 1
        candidate_ids = np.full(len(symbols), NO_SYMBOL)
        queue = np.full(len(symbols), NO_MERGE_PRIORITY)

        def enqueue_merges(left: np.ndarray | slice, right: np.ndarray | slice) -> None:
            candidate_ids[left] = piece_ids = self.results[
                self.pairs.get_indexer(self._pair(symbols[left], symbols[right]))
            ]
            queue[left] = self.priorities[piece_ids] | positions[left]

        enqueue_merges(slice(None, -1), slice(1, None))
        while len(word_spans):
            best_entries = np.minimum.reduceat(queue, word_spans.ravel())[::2]
            active = np.flatnonzero(best_entries != NO_MERGE_PRIORITY)
            word_spans, left = (
                word_spans.take(active, axis=0),
                best_entries[active] & 0xFFFFFFFF,
            )
            queue[left] = NO_MERGE_PRIORITY
            left = left[
                (keys[left] * self.salts[candidate_ids[left]]) >> np.uint64(32)
                >= dropout_threshold
            ]

            right = next_index[left]
            after_right = next_index[right]
            symbols[left], symbols[right], queue[right] = (
                candidate_ids[left],
                NO_SYMBOL,
                NO_MERGE_PRIORITY,
            )
            next_index[left], prev_index[after_right] = after_right, left
            enqueue_merges(prev_index[left], left)
            enqueue_merges(left, after_right)

    @staticmethod
    def _pair(left, right):
        """Pack two symbols into one integer key, which is negative if either symbol is negative."""
        return (left << 32) | right
