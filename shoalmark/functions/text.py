"""Clean manually entered text and build readable labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_sort,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    try_element_at,
    upper,
    when,
    zip_with,
)

from shoalmark.functions.numbers import ColumnOrName, column, fill_null

# Words that stay in lower case within a species name.
MINOR_WORDS = (
    "and",
    "or",
    "in",
    "on",
    "sp.",
    "spp.",
    "unidentified",
    "crabs",
    "worms",
    "matter",
)

STRATUM_LABEL_PATTERN = r"\A([^:]*):([0-9]+)-([0-9]+)m\z"


def normalise_keyword(text: ColumnOrName) -> Column:
    """Trim and upper-case a string for comparison with upper-case ASCII names.

    Return null for non-ASCII input, since upper-casing could convert it to ASCII letters.
    """
    return when(octet_length(text) == length(text), upper(trim(text)))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def mentions(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Check whether a string contains any of the substrings, ignoring ASCII case. False for null input."""
    pattern = "(?i)" + "|".join(rf"\Q{substring}\E" for substring in substrings)
    return fill_null(column(text).rlike(pattern), False)


def words(text: ColumnOrName) -> Column:
    """Split on spaces, dropping empty tokens."""
    return array_remove(split(text, " "), "")


def capitalise(text: ColumnOrName) -> Column:
    """Upper-case the first character of each word and lower-case the rest, keeping the spacing."""
    return array_join(transform(split(lower(text), " "), _upper_first), " ")


def title_case_name(
    text: ColumnOrName, minor_words: Sequence[str] = MINOR_WORDS
) -> Column:
    """Title-case a name, leaving ``minor_words`` in lower case and joining the words with single spaces."""
    title_words = transform(
        words(lower(text)),
        lambda word: when(word.isin(*minor_words), word).otherwise(_upper_first(word)),
    )
    return array_join(title_words, " ")


def zero_pad_code(code: ColumnOrName, width: int = 3) -> Column:
    """Restore the leading zeros of a code that was stored as a number. Longer codes are not truncated."""
    text = trim(column(code).cast("string"))
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def composite_key(*parts: ColumnOrName, separator: str = "-") -> Column:
    """Concatenate codes into a string key. Null parts become ``NA`` so that the others keep their positions."""
    return concat_ws(
        separator, *(fill_null(column(part).cast("string"), "NA") for part in parts)
    )


def normalise_hail_number(text: ColumnOrName) -> Column:
    """Strip leading zeros, surrounding spaces and any suffix such as ``/2`` from a hail number; null if not numeric.

    The result remains a string, so long numbers cannot overflow.
    """
    return null_if_empty(regexp_extract(text, r"\A *0*([0-9]+) *(?:/|\z)", 1))


def parse_stratum_label(label: ColumnOrName) -> Column:
    """Read ``North:50-125m`` as a struct of name, low and high; null for any other form."""
    return when(
        column(label).rlike(STRATUM_LABEL_PATTERN),
        struct(
            regexp_extract(label, STRATUM_LABEL_PATTERN, 1).alias("name"),
            regexp_extract(label, STRATUM_LABEL_PATTERN, 2)
            .try_cast("double")
            .alias("low"),
            regexp_extract(label, STRATUM_LABEL_PATTERN, 3)
            .try_cast("double")
            .alias("high"),
        ),
    )


def format_number_ranges(numbers: ColumnOrName) -> Column:
    """Collapse an integer array into consecutive ranges: ``[1999, 2001, 2002]`` becomes ``["1999", "2001-2002"]``."""
    numbers = array_sort(array_distinct(array_compact(numbers)))
    starts = array_except(numbers, transform(numbers, lambda number: number + 1))
    ends = array_except(numbers, transform(numbers, lambda number: number - 1))
    return zip_with(
        starts, ends, lambda start, end: concat_ws("-", start, when(end != start, end))
    )


def format_prose_list(items: ColumnOrName) -> Column:
    """Format a string array as an English list: ``a``, ``a and b`` or ``a, b, and c``."""
    count = size(items)
    with_serial_comma = concat(
        array_join(F.slice(items, 1, count - 1), ", "),
        lit(", and "),
        try_element_at(items, lit(-1)),
    )
    return when(count > 2, with_serial_comma).otherwise(array_join(items, " and "))


def _upper_first(word: Column) -> Column:
    return concat(upper(F.substring(word, 1, 1)), substr(word, lit(2)))
