"""Build the suffix array and permuted longest common prefix (PLCP) array of a shard.

Implements SA-IS (Nong, Zhang and Chan, 2009) and PLCP construction from irreducible LCP values
(Kärkkäinen, Manzini and Puglisi, 2009) with vectorised NumPy operations.
"""

from __future__ import annotations

import numpy as np

from shoalmark.llm.batches import sizes_to_offsets, ranges, find_run_starts

# Below this many suffixes, a scalar loop is cheaper than vectorised induction.
MIN_VECTORISED_BATCH = 64


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order for an array of bytes or small non-negative integers."""
    if not len(text):
        return np.zeros(0, np.int64)
    symbols = np.zeros(len(text) + 1, np.int32)
    symbols[:-1] = text
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, indexed by text position.

    If both suffixes are preceded by the same symbol, the length is one less than at the previous position.
    Only the remaining (irreducible) lengths require comparing text, which is done eight bytes at a time.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    preceding_symbols = np.append(np.int16(-1), text)[suffix_array]
    irreducible = find_run_starts(preceding_symbols)[1:]
    padded = np.append(text, np.zeros(8, text.dtype))
    chunks = np.ndarray(size + 1, "<u8", padded, strides=(text.itemsize,))

    match_end = np.zeros(size, np.int64)
    match_end[suffix_array[0]] = suffix_array[0]
    current = suffix_array[irreducible]
    previous = suffix_array[irreducible - 1]
    offset = 0
    while len(current):
        diff_bits = chunks[current + offset] ^ chunks[previous + offset]
        equal_symbols = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // (
            8 * text.itemsize
        )
        lcp = np.minimum(
            equal_symbols.astype(np.int64) + offset,
            size - np.maximum(current, previous),
        )
        match_end[current] = current + lcp
        offset += 8 // text.itemsize
        unresolved = np.flatnonzero(lcp == offset)
        current = current[unresolved]
        previous = previous[unresolved]
    return np.maximum.accumulate(match_end) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. The input must have at least two symbols and end with a unique zero sentinel."""
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    l_pass = _InducedSortPass(symbols, ~is_s_type)
    s_pass = _InducedSortPass(symbols.max() - symbols, np.append(is_s_type[:-1], False))

    def induced_sort(sorted_lms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes = l_pass.induce(sorted_lms)
        return l_suffixes, np.append(
            len(symbols) - 1, s_pass.induce(l_suffixes[::-1])[::-1]
        )

    _, s_suffixes = induced_sort(lms_positions[_stable_argsort(symbols[lms_positions])])
    substring_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        s_suffixes[is_lms[s_suffixes]]
    ]
    ranks = _rank_lms_substrings(symbols, lms_positions, substring_order)
    suffix_order = (
        substring_order
        if ranks.max() + 1 == len(lms_positions)
        else _sort_suffixes(ranks)
    )
    l_suffixes, s_suffixes = induced_sort(lms_positions[suffix_order])

    # Within each bucket, L-type suffixes sort before S-type suffixes.
    s_counts = np.bincount(symbols) - l_pass.counts
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[
        np.arange(len(l_suffixes))
        + np.repeat(sizes_to_offsets(s_counts)[:-1], l_pass.counts)
    ] = l_suffixes
    suffix_array[
        np.arange(len(s_suffixes)) + np.repeat(np.cumsum(l_pass.counts), s_counts)
    ] = s_suffixes
    return suffix_array


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last position's type."""
    run_starts = find_run_starts(symbols)
    run_symbols = symbols[run_starts]
    return np.append(
        np.repeat(run_symbols[:-1] < run_symbols[1:], np.diff(run_starts)), True
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the substrings between consecutive leftmost S-type (LMS) positions."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    is_new = np.ones(len(lms_positions), bool)
    if len(candidates):
        sizes = lengths[candidates]
        current = ranges(starts[candidates], sizes)
        previous = current + np.repeat(
            starts[candidates - 1] - starts[candidates], sizes
        )
        is_new[candidates] = np.logical_or.reduceat(
            symbols[current] != symbols[previous], sizes_to_offsets(sizes)[:-1]
        )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort((keys.astype(np.int64) << 32) | np.arange(len(keys))) & 0xFFFFFFFF


class _InducedSortPass:
    """An induced sorting pass in one direction, inserting each scanned suffix's predecessor at its bucket head."""

    def __init__(self, buckets: np.ndarray, is_target_type: np.ndarray):
        self.buckets = buckets
        self.previous_bucket = np.append(
            np.int32(-1), ((buckets + 1) * is_target_type - 1)[:-1]
        )
        self.counts = np.bincount(
            self.previous_bucket + 1, minlength=buckets.max() + 2
        )[1:]

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Induce the sorted suffixes of the target type from sorted suffixes of the opposite type.

        All slots before the next empty one are final, so they can be processed as a batch.
        """
        seeds = seeds.compress(self.previous_bucket[seeds] >= 0)
        seed_buckets = self.buckets[seeds]
        bucket_offsets = sizes_to_offsets(
            self.counts + np.bincount(seed_buckets, minlength=len(self.counts))
        )
        slots = np.full(bucket_offsets[-1], -1)
        slots[np.arange(len(seeds)) + np.cumsum(self.counts)[seed_buckets]] = seeds

        heads = bucket_offsets.copy()
        position = 0
        window_size = 1024
        while position < len(slots):
            batch = slots[position : position + window_size]
            min_index = batch.argmin()
            if batch[min_index] < 0:
                batch = batch[:min_index]
            if len(batch) < MIN_VECTORISED_BATCH:
                batch = slots[position : position + MIN_VECTORISED_BATCH]
                self._place_one_by_one(batch, slots, heads)
            else:
                self._place_together(batch, slots, heads)
            position += len(batch)
            window_size = min(4 * len(batch) + 1024, 32768)
        return slots[ranges(bucket_offsets[:-1], self.counts)]

    def _place_together(
        self, batch: np.ndarray, slots: np.ndarray, heads: np.ndarray
    ) -> None:
        buckets = self.previous_bucket[batch]
        order = _stable_argsort(buckets)[np.count_nonzero(buckets < 0) :]
        buckets = buckets[order]
        starts = find_run_starts(buckets)
        unique_buckets = buckets[starts]
        sizes = np.append(starts[1:], len(buckets))[: len(starts)] - starts
        slots[
            (heads[unique_buckets] - starts).repeat(sizes) + np.arange(len(buckets))
        ] = (batch[order] - 1)
        heads[unique_buckets] += sizes

    def _place_one_by_one(
        self, batch: np.ndarray, slots: np.ndarray, heads: np.ndarray
    ) -> None:
        """Insert predecessors sequentially. ``batch`` is a view of ``slots``, so the loop sees newly filled slots."""
        previous_bucket = self.previous_bucket.data
        slots = slots.data
        heads = heads.data
        for suffix in batch.data:
            bucket = previous_bucket[suffix]
            if bucket >= 0:
                slots[heads[bucket]] = suffix - 1
                heads[bucket] += 1
