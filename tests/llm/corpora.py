"""Small synthetic corpora, with the edge cases that every operator must handle."""

from __future__ import annotations

import random
import string
import zlib
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shoalmark.llm.tokens import resolve_vocabulary_path
from tests.support import group_by_key, table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id",
    "content",
    "start",
    "end",
    "kind",
    "kept",
    "score",
    "block",
    "chunk",
    "range",
    "ids",
    "cut",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase + "éß"
    words = (
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    documents_df = table(spark, "doc_id long, text string", rows).repartition(3)
    return documents_df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def assert_manifest_covers(
    chunks: list[dict], texts: Mapping[int, str | None]
) -> bytes:
    """Assert that the chunks cover every token exactly once, with no gaps. Return the token ids in packed order."""
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))
    chunks_by_doc = group_by_key(
        sorted(chunks, key=lambda chunk: chunk["start"]), "doc_id"
    )
    ids_by_position = {}
    assert set(chunks_by_doc) == set(texts)
    for doc_id, doc_chunks in chunks_by_doc.items():
        ids = np.array(
            [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        start = 0
        for chunk in doc_chunks:
            segment = ids_by_position[2048 * chunk["sequence_id"] + chunk["offset"]] = (
                ids[start : start + chunk["length"]]
            )
            assert (chunk["start"], chunk["doc_tokens"], chunk["ids_crc32"]) == (
                start,
                len(ids),
                zlib.crc32(segment),
            )
            assert 0 < chunk["length"] <= 2048 - chunk["offset"]
            start += chunk["length"]
        assert start == len(ids)
    segments = [ids_by_position[position] for position in sorted(ids_by_position)]
    assert (
        len(segments) == len(chunks)
        and sorted(ids_by_position) == np.cumsum([0, *map(len, segments[:-1])]).tolist()
    )
    return np.concatenate(segments).tobytes()
