"""Row-wise statistics over a small set of rating columns. Nulls are ignored."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, sqrt, try_divide

from rosterlens.functions.numbers import flag, total


def row_mean(values: Sequence[Column]) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return try_divide(_sum_non_null(values), _count_non_null(values))


def row_stddev(values: Sequence[Column]) -> Column:
    """Return the sample stddev of two or more columns; null if fewer than two are non-null.

    Uses pairwise differences rather than deviations from the mean, so whole and half-point
    ratings give an exact variance and never cross a threshold due to rounding error.
    """
    pairwise_diffs = [left - right for left, right in combinations(values, 2)]
    sum_of_squares = _sum_non_null([diff * diff for diff in pairwise_diffs])
    non_null_count = _count_non_null(values)
    return sqrt(try_divide(sum_of_squares, non_null_count * (non_null_count - 1)))


def _sum_non_null(values: Sequence[Column]) -> Column:
    zero = lit(0.0)
    return total(coalesce(value, zero) for value in values)


def _count_non_null(values: Sequence[Column]) -> Column:
    return total(flag(value.isNotNull()) for value in values)
