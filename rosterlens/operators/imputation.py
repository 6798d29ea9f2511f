"""Imputation of missing values with group medians and modes."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from rosterlens.functions.numbers import finite_or_null
from rosterlens.operators.quantiles import StatsByMeasure, Measure, describe_together
from rosterlens.runtime.joins import join_group_stats
from rosterlens.runtime.parallel import run_concurrently
from rosterlens.runtime.summaries import coalesce_if_small, materialize

ImputationRules = Mapping[str, Sequence[str]]


def compute_medians(df: DataFrame, medians: ImputationRules) -> StatsByMeasure:
    """Compute each column's ``median`` and missing value count (``gaps``) per group."""
    null_bucket = {"gaps": "value IS NULL"}
    measures = {
        name: Measure(name, by, buckets=null_bucket) for name, by in medians.items()
    }
    return describe_together(df, measures)


def count_imputable_values(stats: DataFrame) -> int:
    """Count the values that can be imputed, given one column's ``compute_medians`` result."""
    return (
        coalesce_if_small(stats)
        .filter("median IS NOT NULL")
        .agg(F.sum("gaps"))
        .first()[0]
        or 0
    )


def fill_missing(
    df: DataFrame,
    medians: ImputationRules | None = None,
    modes: ImputationRules | None = None,
    measured: StatsByMeasure | None = None,
) -> DataFrame:
    """Impute numeric columns with the exact group median and categorical columns with the group mode.

    ``medians`` and ``modes`` map each column to its grouping keys; empty keys mean the whole table.
    All fill values are computed from the original input, so imputations do not affect each other.
    Non-finite numbers are treated as missing. A value stays null if its row has a null key or its
    group has no valid values. A boolean ``<column>_filled`` marks the imputed rows for each column.
    Pass a ``compute_medians`` result as ``measured`` to avoid recomputing it.
    """
    medians, modes = medians or {}, modes or {}
    rules, measured = {**medians, **modes}, measured or compute_medians(df, medians)

    def compute_fill_values(name: str, by: Sequence[str]) -> DataFrame:
        stats = (
            measured[name].select(*by, "median")
            if name in medians
            else _compute_modes(df, name, by)
        )
        return materialize(stats.toDF(*by, f"_fill_{name}"))

    jobs = [partial(compute_fill_values, name, by) for name, by in rules.items()]
    joined, updates = df, {}
    for name, fill_values in zip(
        rules, run_concurrently(df.sparkSession, jobs), strict=True
    ):
        joined = join_group_stats(joined, fill_values, rules[name])
        value = finite_or_null(name) if name in medians else col(name)
        fill_value = col(f"_fill_{name}")
        updates[name] = coalesce(value, fill_value)
        updates[f"{name}_filled"] = value.isNull() & fill_value.isNotNull()
    return joined.withColumns(updates).drop(*[f"_fill_{name}" for name in rules])


def _compute_modes(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the mode of each group, breaking ties by the first value in sort order."""
    counts = (
        df.select(*by, column)
        .dropna()
        .groupBy(*by, column)
        .agg(count("*").alias("_uses"))
    )
    return counts.groupBy(*by).agg(min_by(column, struct(-col("_uses"), column)))
