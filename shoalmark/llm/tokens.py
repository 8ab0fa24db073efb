"""Encode full texts as token ids using a ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoalmark.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
)

WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 256
# Delimits the tokens of consecutive words. Chosen because it rarely occurs in real text.
SEPARATOR = "\x01"
# Exercises every per-word encoding optimisation to check whether a vocabulary supports them.
PROBE_TEXT = "The Quick,\tbrown  fox's kits.\nJumped.. Over (lazy), 12.5 Dogs, naïvely,! abcdefghijklmnopqrstuvwxyz"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary in ``directory``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Encodes batches of texts within a Spark task, without adding special tokens.

    Uncased vocabularies with an end-of-word suffix encode each word independently and discard whitespace.
    For these, token ids are cached per word and only cache misses are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bare_model = Tokenizer(self.tokenizer.model)
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.words = pa.array([], pa.large_string())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))

        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.by_word = bool(suffix) and len(self.separator) == 1
        if self.by_word:
            tokens = map(
                self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())
            )
            self.ends_word = np.array(
                [token is not None and token.endswith(suffix) for token in tokens]
            )
            self.by_word = np.array_equal(
                self.encode(pa.array([PROBE_TEXT]))[0],
                self._encode_each([PROBE_TEXT]).values,
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            encoded = self._encode_each(texts.to_pylist())
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(_normalise_for_cache(texts))
        dictionary_array = word_lists.values.dictionary_encode()
        encoded = self._look_up(dictionary_array.dictionary).take(
            dictionary_array.indices
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to appear early, so keep the oldest entries when trimming the cache.
        self.words, self.word_ids = (
            self.words[:WORD_CACHE_SIZE],
            self.word_ids[:WORD_CACHE_SIZE],
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(self.words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(self.words))
        )
        is_miss = cache_indices[:-1] < 0
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )

        new_ids = []
        for mask, encode in (
            (is_miss & is_plain, self._encode_plain),
            (is_miss & ~is_plain, self._encode_together),
        ):
            new_words = words.filter(mask)
            cache_indices[np.flatnonzero(mask)] = len(self.words) + np.arange(
                len(new_words)
            )
            self.words = pa.concat_arrays([self.words, new_words])
            for start in range(0, len(new_words), WORDS_PER_CALL):
                new_ids.append(
                    encode(
                        new_words.slice(start, WORDS_PER_CALL)
                        .to_numpy(zero_copy_only=False)
                        .tolist()
                    )
                )
        self.word_ids = pa.concat_arrays([self.word_ids, *new_ids])
        return self.word_ids.take(cache_indices[:-1])

    def _encode_plain(self, words: list[str]) -> pa.Array:
        """Encode words containing only a-z, which need no normalisation or pre-tokenization."""
        [encoding] = self.bare_model.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return to_list_array(ids, np.append(0, np.flatnonzero(self.ends_word[ids]) + 1))

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode words as one joined string (twice as fast), or individually if any contains the separator."""
        ids = self._encode_each(
            [f" {SEPARATOR} ".join(["", *words, ""])]
        ).values.to_numpy()
        separator_indices = np.flatnonzero(ids == self.separator[0])
        if len(separator_indices) != len(words) + 1:
            return self._encode_each(words)
        return to_list_array(
            np.delete(ids, separator_indices),
            separator_indices - np.arange(len(separator_indices)),
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            sizes_to_offsets(list(map(len, ids))),
        )


def _normalise_for_cache(texts: pa.Array) -> pa.Array:
    """Lowercase the initial in ``Word`` and split punctuation off ``word.`` or ``word,``. Token ids are unaffected."""
    data, offsets = to_byte_buffer(texts)
    is_lower = data - np.uint8(ord("a")) < 26
    is_initial_capital = (
        (data[:-2] <= ord(" ")) & (data[1:-1] - np.uint8(ord("A")) < 26) & is_lower[2:]
    )
    split_points = (
        np.flatnonzero(
            is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    data = data.copy()
    data[np.flatnonzero(is_initial_capital) + 1] += ord("a") - ord("A")
    spaced = to_binary_array(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )
    return spaced.cast(pa.large_string())
