"""Binning of numeric values into ordered bands. Upper edges are inclusive."""

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, get, lit, when

from rosterlens.functions.numbers import ColumnOrName, as_column, finite_or_null

# Years of service. The band edges are parsed from the labels.
TENURE_BANDS = ("0-1", "1-3", "3-5", "5-10", "10+")

# Salary quintiles and their quantile boundaries.
SALARY_BANDS = ("P0-20", "P20-40", "P40-60", "P60-80", "P80-100")
SALARY_QUANTILES = (0.2, 0.4, 0.6, 0.8)

# Labels and thresholds for the ratio of actual to expected pay.
PAY_STATUSES = ("underpaid", "fair", "overpaid")
PAY_STATUS_EDGES = (0.95, 1.05)


def assign_band(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first edge >= ``value``, else the last label. Nulls propagate."""
    value = as_column(value)
    band = when(value > edges[-1], labels[-1])
    for edge, label in zip(edges, labels[:-1], strict=True):
        band = band.when(value <= edge, label)
    return band


def binary_search_index(sorted_array: Column, size: int, value: Column) -> Column:
    """Binary search ``size`` elements for the index of the last one <= ``value``, or 0 if none."""
    steps = [1 << bit for bit in reversed(range(max(size, 1).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda idx, step: when(
            get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def parse_tenure_edges(labels: Sequence[str]) -> list[float]:
    """Parse the lower edges, in years, from band labels such as '0-1', '1-3' and '3+'."""
    edges = [re.split("[-+]", str(label))[0] for label in labels]
    expected_labels = [
        *map("-".join, pairwise(edges)),
        *(f"{last}+" for last in edges[-1:]),
    ]
    if len(edges) > 1 and list(labels) == expected_labels:
        years = [float(edge) for edge in edges]
        if all(low < high for low, high in pairwise(years)):
            return years
    raise ValueError(
        f"tenure_bands must follow on like '0-1', '1-3', '3+', not {list(labels)}"
    )


def tenure_band(years: ColumnOrName, labels: Sequence[str] = TENURE_BANDS) -> Column:
    """Return the tenure band, or null if ``years`` is below the first band or not finite."""
    years, (min_years, *edges) = as_column(years), parse_tenure_edges(labels)
    return when(finite_or_null(years) >= min_years, assign_band(years, edges, labels))


def pay_status(equity_score: ColumnOrName) -> Column:
    return coalesce(
        assign_band(equity_score, PAY_STATUS_EDGES, PAY_STATUSES), lit("unknown")
    )
