"""Aggregate expressions for catch rates and ratios. All support partial aggregation before the shuffle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    collect_set,
    count,
    exp,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    var_samp,
    when,
)

from shoalmark.functions.numbers import (
    ColumnOrName,
    column,
    null_if_zero,
    zero_if_null,
    positive_or_null,
    ratio,
)


class DeltaMoments(NamedTuple):
    """Summary statistics of a zero-inflated variable, describing zero and nonzero values separately.

    ``n`` is the number of values and ``p`` is the proportion of zeros. ``mu`` and ``rho`` are the mean and
    coefficient of variation of the nonzero values.
    """

    n: Column
    p: Column
    mu: Column
    rho: Column

    @classmethod
    def from_summary(
        cls, n: Column, n_nonzero: Column, mean: Column, stddev: Column
    ) -> DeltaMoments:
        """Build from the total count and the count, mean and standard deviation of the nonzero values.

        With only one nonzero value, ``rho`` is 1 / sqrt(n).
        """
        rho = when(n_nonzero == 1, ratio(lit(1.0), sqrt(n))).otherwise(
            ratio(stddev, mean)
        )
        return cls(n, ratio(n - n_nonzero, n), mean, rho)

    def named(self) -> list[Column]:
        """Return the four aggregates aliased to their field names."""
        return [value.alias(name) for name, value in self._asdict().items()]


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by a condition. Return 0 if there are none."""
    return zero_if_null(F.sum(value if where is None else when(where, column(value))))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of the non-null values."""
    value, weight = column(value), column(weight)
    return ratio(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def count_positive(value: ColumnOrName) -> Column:
    """Count the values greater than 0."""
    return count(positive_or_null(value))


def geometric_mean(value: ColumnOrName) -> Column:
    """Return the geometric mean of the positive values, or 0 if there are none."""
    return zero_if_null(exp(avg(log(positive_or_null(value)))))


def harmonic_mean(value: ColumnOrName) -> Column:
    """Return the harmonic mean of the positive values, or 0 if there are none."""
    return ratio(lit(1.0), avg(1 / positive_or_null(value)), 0.0)


def harmonic_mean_std_error(value: ColumnOrName) -> Column:
    """Return the delta-method standard error of ``harmonic_mean``, or null for fewer than two positive values."""
    return harmonic_mean(value) ** 2 * sqrt(
        ratio(var_samp(1 / positive_or_null(value)), count_positive(value))
    )


def harmonic_spread(value: ColumnOrName) -> Column:
    """Return the harmonic analogue of the standard deviation: ``1 / stddev_pop(1 / x)`` over the positive values."""
    return ratio(lit(1.0), stddev_pop(1 / positive_or_null(value)))


def sample_stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: exactly 0, with no floating-point error, for one value or equal values."""
    return when(F.min(value) < F.max(value), stddev_samp(value)).otherwise(0.0)


def delta_moments(value: ColumnOrName) -> DeltaMoments:
    """Return the ``DeltaMoments`` of a column as aggregate expressions."""
    nonzero = null_if_zero(value)
    return DeltaMoments.from_summary(
        count(value), count(nonzero), avg(nonzero), sample_stddev(nonzero)
    )


def concat_distinct_codes(code: ColumnOrName, separator: str) -> Column:
    """Concatenate a group's distinct codes in ascending order. Return null if there are none."""
    codes = sort_array(collect_set(code))
    return when(size(codes) > 0, array_join(codes.cast("array<string>"), separator))
