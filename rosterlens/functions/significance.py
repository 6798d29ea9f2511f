"""Test statistics and p-values, for tables with one row per test."""

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, sqrt, when

from rosterlens.functions.numbers import ColumnOrName, as_column, safe_divide

SIGNIFICANCE_LEVEL = 0.05


def chi_square_tail(
    statistic: ColumnOrName, degrees_of_freedom: ColumnOrName
) -> Column:
    """Return the upper-tail chi-square p-value; null unless the degrees of freedom are positive.

    Spark SQL has no distribution functions, so this calls the bundled Apache Commons Math.
    """
    statistic = as_column(statistic)
    dof = as_column(degrees_of_freedom)
    p_value = java_method(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        dof / 2.0,
        statistic / 2.0,
    )
    return when(statistic.isNotNull() & (dof > 0), p_value.cast("double"))


def two_sided_normal_tail(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    z = as_column(z)
    return chi_square_tail(z * z, lit(1))


def two_proportion_z(
    events: Column, size: Column, other_events: Column, other_size: Column
) -> Column:
    """Return the pooled z statistic for one proportion minus another; null if a group is empty."""
    pooled_rate = (events + other_events) / (size + other_size)
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / size + 1 / other_size))
    rate_diff = events / size - other_events / other_size
    return when(
        (size > 0) & (other_size > 0), safe_divide(rate_diff, standard_error, 0.0)
    )


def below_four_fifths(
    events: Column, size: Column, top_events: Column, top_size: Column
) -> Column:
    """Check whether a rate is below 80% of the highest rate (the four-fifths rule).

    The counts are cross-multiplied as decimals, so a ratio of exactly 80% is never flagged.
    """
    decimal_type = "decimal(18, 0)"
    return (
        events.cast(decimal_type) * top_size * 5
        < top_events.cast(decimal_type) * size * 4
    )
