"""Turn rule tables, written as plain Python data, into expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from shoalmark.functions.numbers import ColumnOrName, column, or_else


def span(first: int, last: int) -> tuple[int, ...]:
    """The codes from ``first`` through ``last``."""
    return tuple(range(first, last + 1))


def any_of(conditions: Iterable[Column]) -> Column:
    """True where at least one of the conditions holds."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """True where every condition holds."""
    return reduce(and_, conditions, lit(True))


def constants(values: Iterable[object]) -> Column:
    """A constant array of numbers, of texts or of lists of them, sent to the JVM at once instead of value by value."""
    values = list(values)
    return from_json(lit(json.dumps(values)), _type_of(values))


def each_of(values: Iterable[object]) -> Column:
    """Repeat a row once for each of the constant ``values``."""
    return explode(constants(values))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """The outcome of the first (condition, outcome) rule that holds. A null condition does not hold."""
    chain = None
    for condition, outcome in rules:
        chain = (
            when(condition, outcome)
            if chain is None
            else chain.when(condition, outcome)
        )
    return lit(default) if chain is None else chain.otherwise(default)


def classify(
    code: ColumnOrName,
    classes: Mapping[object, Sequence[object]],
    default: object = None,
) -> Column:
    """The first class that lists the code among its members."""
    code = column(code)
    return first_match(
        ((code.isin(*members), label) for label, members in classes.items()), default
    )


def look_up(
    key: ColumnOrName, table: Mapping[object, object], default: object = None
) -> Column:
    """The table's entry for a key. Unlike ``classify``, this evaluates a costly key only once."""
    entry = try_element_at(
        map_from_arrays(constants(table), constants(table.values())), column(key)
    )
    return entry if default is None else or_else(entry, default)


def by_member(classes: Mapping[object, Sequence[object]]) -> dict[object, object]:
    """Turn a table of classes and their members into one of members and their class."""
    return {member: label for label, members in classes.items() for member in members}


def group_label(code: ColumnOrName, groups: Sequence[Sequence[object]]) -> Column:
    """Name the group that holds a code, as in ``3+4``. Later groups override earlier ones."""
    return classify(code, {_joined(group): group for group in reversed(groups)}, "")


def field_group_label(
    groups_by_field: Mapping[str, Sequence[Sequence[object]]],
) -> Column:
    """Name the first group, over several fields, that holds a row, as in ``major-3+4``."""
    return first_match(
        (
            (col(field).isin(*group), f"{field}-{_joined(group)}")
            for field, groups in groups_by_field.items()
            for group in groups
        ),
        "",
    )


def _type_of(value: object) -> str:
    if isinstance(value, (list, tuple)):
        return f"array<{_type_of(value[0])}>"
    return {int: "int", float: "double", str: "string"}[type(value)]


def _joined(group: Sequence[object]) -> str:
    return "+".join(map(str, group))
