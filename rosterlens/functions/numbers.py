"""Safe arithmetic helpers that never raise and represent missing values only as null."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

from rosterlens.functions.names import quoted

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value as a double, or null if it is NaN or infinite.

    Multiplying by zero turns infinity into NaN. Unlike ``when``, this lets Spark evaluate an
    expensive expression only once.
    """
    if isinstance(value, str):
        return expr(f"nanvl({quoted(value)} * 0D + {quoted(value)}, NULL)")
    return nanvl(value * 0.0 + value, lit(None))


def is_finite(name: str) -> Column:
    """Check whether a column is finite, in a form that supports Parquet predicate pushdown."""
    return expr(
        f"{quoted(name)} > double('-Infinity') AND {quoted(name)} < double('Infinity')"
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms."""
    return reduce(add, terms)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float
) -> Column:
    """Return the quotient, or ``default`` if either operand is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def percent_below(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the percentage by which ``value`` is below ``baseline``; null if the baseline is 0."""
    baseline = as_column(baseline)
    return try_divide((baseline - as_column(value)) * 100, baseline)


def round_scaled(value: Column, decimals: int) -> Column:
    """Round per-employee columns half to even, like ``bround`` but without decimal arithmetic."""
    scale = 10.0**decimals
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return rint(value * scale) / scale + 0.0


def round_to_significant_bits(name: str, bits: int) -> Column:
    """Round a numeric column to ``bits`` significant bits, preserving sort order.

    Uses Veltkamp splitting on doubles. Values are clamped to [-1e290, 1e290] to avoid overflow,
    and null maps to the lower bound.
    """
    clamped = f"least(greatest(double({quoted(name)}), -1e290), 1e290)"
    scaled = f"{clamped} * {2 ** (53 - bits) + 1}D"
    return expr(f"{scaled} - ({scaled} - {clamped})")
