"""An inverted trigram index for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes of
lowercased UTF-8. Each posting is a bitmap over a *block* of 64 consecutive document ids, so full
posting lists are never collected and postings can be intersected with bitwise operations.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    getbit,
    greatest,
    length,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    substring,
)

# A subpattern that can match more strings than this is treated as a wildcard.
MAX_ALTERNATIVES = 15


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR query whose terms are trigrams or nested queries."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def evaluate(self, postings: Mapping):
        """Evaluate the query against trigram postings, which may be bitmaps, bitmap columns or sets."""
        operands = (
            postings[term] if isinstance(term, str) else term.evaluate(postings)
            for term in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, operands)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return a query that every matching text satisfies, or None if the pattern has no required trigrams.

    The pattern must use regex syntax common to Java and Python.
    """
    strings, query = _analyse_sequence(syntax.parse(pattern))
    return query if strings is None else _query_from_strings(strings)


def build_index(
    texts: DataFrame, query_trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bitmap``), optionally restricted to ``query_trigrams``."""
    lowercased = texts.select("doc_id", lower("text").cast("binary").alias("folded"))
    positions = lowercased.select(
        "*", explode(sequence(lit(1), greatest(length("folded") - 2, lit(1))))
    )
    trigrams = positions.select(
        "doc_id",
        substring("folded", col("col"), lit(3)).cast("string").alias("trigram"),
    )
    if query_trigrams is not None:
        trigrams = trigrams.filter(col("trigram").isin(sorted(query_trigrams)))
    return trigrams.groupBy("trigram", shiftright("doc_id", 6).alias("block")).agg(
        bit_or(expr("shiftleft(1L, CAST(doc_id & 63 AS int))")).alias("bitmap")
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``block`` containing a candidate, with a ``candidates`` map from query name to bitmap."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    blocks = (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
    )
    postings = {
        trigram: _Bitmap(coalesce(col("postings")[trigram], lit(0)))
        for trigram in trigrams
    }
    bitmaps = array(*(query.evaluate(postings).column for query in queries.values()))
    return (
        blocks.select("block", bitmaps.alias("bitmaps"))
        .filter(exists("bitmaps", lambda bitmap: bitmap != 0))
        .select(
            "block", map_from_arrays(lit(list(queries)), "bitmaps").alias("candidates")
        )
    )


def explode_candidates(blocks: DataFrame) -> DataFrame:
    """Explode ``find_candidates`` bitmaps into one row per ``doc_id``, with the matching query names in ``meets``."""
    bit_position = col("place")
    matched_queries = map_keys(
        map_filter("candidates", lambda _, bitmap: getbit(bitmap, bit_position) == 1)
    )
    return (
        blocks.withColumn("place", explode(sequence(lit(0), lit(63))))
        .select(
            (shiftleft("block", 6) + bit_position).alias("doc_id"),
            matched_queries.alias("meets"),
        )
        .filter(size("meets") > 0)
    )


class _Bitmap:
    """Wraps a bitmap column so that ``&`` and ``|`` are bitwise operations."""

    def __init__(self, column: Column):
        self.column = column

    def __and__(self, other: _Bitmap) -> _Bitmap:
        return _Bitmap(self.column.bitwiseAND(other.column))

    def __or__(self, other: _Bitmap) -> _Bitmap:
        return _Bitmap(self.column.bitwiseOR(other.column))


def _analyse_sequence(
    nodes: Iterable[tuple],
) -> tuple[set[str] | None, TrigramQuery | None]:
    """Return either the small set of strings a regex node sequence can match, or a query its matches satisfy."""
    strings, required_queries, is_exact = {""}, [], True
    for node in nodes:
        alternatives, query = _item(*node)
        if (
            alternatives is not None
            and len(strings) * len(alternatives) <= MAX_ALTERNATIVES
        ):
            strings = {prefix + suffix for prefix in strings for suffix in alternatives}
        else:
            required_queries += [_query_from_strings(strings), query]
            strings, is_exact = alternatives or {""}, False
    return (
        (strings, None)
        if is_exact
        else (None, _and_query([*required_queries, _query_from_strings(strings)]))
    )


def _item(opcode, argument) -> tuple[set[str] | None, TrigramQuery | None]:
    if opcode is syntax.LITERAL:
        return _expand_character_class([(opcode, argument)]), None
    if opcode is syntax.IN:
        return _expand_character_class(argument), None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, None
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _analyse_alternation(argument[1])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _analyse_alternation([[], body])
        # Unroll at most three repetitions, since further ones add no new trigrams.
        wildcard_suffix = (
            [] if min_repeats == max_repeats <= 3 else [(syntax.ANY, None)]
        )
        return _analyse_sequence([*body] * min(min_repeats, 3) + wildcard_suffix)
    return None, None


def _analyse_alternation(
    branches: Iterable,
) -> tuple[set[str] | None, TrigramQuery | None]:
    results = [_analyse_sequence(branch) for branch in branches]
    if all(strings is not None for strings, _ in results):
        strings = set().union(*(strings for strings, _ in results))
        if len(strings) <= MAX_ALTERNATIVES:
            return strings, None
    return None, _or_query(
        [
            query if strings is None else _query_from_strings(strings)
            for strings, query in results
        ]
    )


def _expand_character_class(members: Iterable[tuple]) -> set[str] | None:
    """Return the lowercased characters of a small ASCII class, otherwise None. Non-ASCII case folding is irregular."""
    code_points = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        first, last = argument if opcode is syntax.RANGE else (argument, argument)
        if last > 127:
            return None
        code_points.update(range(first, last + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= MAX_ALTERNATIVES else None


def _query_from_strings(strings: set[str]) -> TrigramQuery | None:
    return _or_query(
        [
            _and_query([string[i : i + 3] for i in range(len(string) - 2)])
            for string in sorted(strings)
        ]
    )


def _and_query(terms: list[TrigramQuery | str | None]) -> TrigramQuery | None:
    unique_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return TrigramQuery(True, unique_terms) if unique_terms else None


def _or_query(terms: list[TrigramQuery | None]) -> TrigramQuery | None:
    return None if None in terms else TrigramQuery(False, tuple(terms))
