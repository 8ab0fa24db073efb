"""Language-agnostic features that measure how closely a text resembles natural prose."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoalmark.llm.batches import to_list_array, sliced, select_valid_texts

BATCH_BYTES = 1 << 20
# Common sentence punctuation that can precede or follow a word.
PUNCTUATION_MARKS = ".,;:?\"'()"

RATIO_FEATURES = (
    "shouted_words",
    "capitalised_words",
    "numbers",
    "words_with_symbols",
    "bare_symbols",
    "punctuated_words",
    "doubled_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
)
# Including each ratio's square root lets a model weight the first few occurrences more than later ones.
FEATURES = (*RATIO_FEATURES, *(f"root_{name}" for name in RATIO_FEATURES))


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` array in ``FEATURES`` order for each input row.

    All features are in [0, 1], so length alone cannot push a text far outside the training distribution.
    Null, empty and blank texts get all zeros.
    """

    def featurise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            features = _compute_ratio_features(batch["text"])
            features |= {
                f"root_{name}": np.sqrt(features[name]) for name in RATIO_FEATURES
            }
            values = np.column_stack([features[name] for name in FEATURES])
            offsets = np.arange(len(values) + 1) * len(FEATURES)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "features": to_list_array(values.ravel(), offsets),
                }
            )

    return select_valid_texts(documents).mapInArrow(
        featurise_batches, "doc_id long, features array<double>"
    )


class _DictionaryEncodedTokens:
    """Dictionary-encoded non-empty tokens (words or lines) from a batch of texts."""

    def __init__(self, token_lists: pa.ListArray):
        encoded = token_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        is_non_empty = (pc.binary_length(self.distinct).to_numpy() > 0)[
            encoded.indices.to_numpy()
        ]
        self.codes = encoded.indices.to_numpy()[is_non_empty].astype(np.int64)
        self.rows = (
            token_lists.value_parent_indices().to_numpy()[is_non_empty].astype(np.int64)
        )
        self.counts = np.bincount(self.rows, minlength=len(token_lists))

    def share(
        self, row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def mean(self, values_by_code: pa.Array) -> np.ndarray:
        return self.share(
            self.rows, values_by_code.cast(pa.float64()).to_numpy()[self.codes]
        )

    def repeats(self, row_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the fraction of tokens whose code already occurred in the same text."""
        num_codes = int(codes.max(initial=0)) + 1
        keys = np.sort(row_indices * num_codes + codes)
        return self.share(keys[1:][keys[1:] == keys[:-1]] // num_codes)


def _compute_ratio_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _DictionaryEncodedTokens(pc.ascii_split_whitespace(texts))
    lines = _DictionaryEncodedTokens(pc.split_pattern(texts, "\n"))
    trimmed = pc.utf8_trim(words.distinct, PUNCTUATION_MARKS)
    pair_starts = np.flatnonzero(words.rows[1:] == words.rows[:-1])
    pair_rows = words.rows[pair_starts]
    left_codes = words.codes[pair_starts]
    right_codes = words.codes[pair_starts + 1]
    return {
        "shouted_words": words.mean(
            pc.and_(pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1))
        ),
        "capitalised_words": words.mean(pc.utf8_is_title(trimmed)),
        "numbers": words.mean(pc.utf8_is_digit(trimmed)),
        "words_with_symbols": words.mean(pc.invert(pc.utf8_is_alnum(trimmed))),
        "bare_symbols": words.mean(
            pc.match_substring_regex(words.distinct, "^[[:punct:]]+$")
        ),
        "punctuated_words": words.mean(pc.not_equal(trimmed, words.distinct)),
        "doubled_words": words.share(pair_rows[left_codes == right_codes]),
        "repeated_words": words.repeats(words.rows, words.codes),
        "repeated_word_pairs": words.repeats(
            pair_rows, left_codes * len(words.distinct) + right_codes
        ),
        "repeated_lines": lines.repeats(lines.rows, lines.codes),
    }
