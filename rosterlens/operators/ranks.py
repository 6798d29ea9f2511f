"""Find the values at given ranks per group, without sorting or collecting any group.

The first scan builds a histogram, whose cumulative counts identify the bins containing a target
rank. Each further scan considers only the rows in those bins and subdivides them, until every
target rank is in a bin with one distinct value. Scores and counts take one scan, and salaries two.
Only per-bin counts are shuffled, so group size does not matter.

A bin contains ``size`` values from ``low`` to ``high``. Its group has ``count`` values, of which
``before`` are below the bin and ``start`` are below its parent bin.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rosterlens.functions.numbers import round_to_significant_bits
from rosterlens.runtime.joins import join_lookup
from rosterlens.runtime.limits import max_group_rows
from rosterlens.runtime.summaries import materialize

# Zero-based ranks by name, each a SQL expression in terms of the group size ``count``.
Ranks = Mapping[str, str]

# The initial histogram has 256 bins per power of two, so the value range need not be known.
_BIN_BITS = 9

_EXTENT_AGGREGATES = ("count(value) AS size", "min(value) AS low", "max(value) AS high")
_BIN_COLUMNS = ("bin", "count", "before", "size", "low", "high")


def values_at_ranks(
    df: DataFrame,
    measure: Column,
    by: Sequence[str],
    ranks: Ranks,
    initial_bin: Column | None = None,
) -> DataFrame:
    """Return the values of a numeric measure at the named ranks per group, preserving its type.

    A caller that knows the approximate values can save a scan by passing ``initial_bin``. Any
    non-null column that is non-decreasing in ``value`` within each group gives the same result.
    """
    values = df.select(*by, measure.alias("value")).dropna()
    if initial_bin is not None:
        values = values.withColumn("bin", initial_bin)
    return search(values, histogram(values, by), by, ranks).drop("count")


def histogram(values: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Build a histogram of ``value``, with optional extra aggregates. Nulls are not counted."""
    bins = (
        _assign_bins(values)
        .groupBy(*by, "bin")
        .agg(expr("max(0L) AS start"), *map(expr, _EXTENT_AGGREGATES), *extra_aggs)
    )
    bins_with_count = bins.withColumn("count", F.sum("size").over(group_window(by)))
    return bins_with_count.withColumn("before", _preceding_count(by))


def group_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's initial bins, or over the sub-bins of one parent bin."""
    return Window.partitionBy(*by, "start")


def search(
    values: DataFrame,
    bins: DataFrame,
    by: Sequence[str],
    ranks: Ranks,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``histogram`` group, with its ``count`` and the values at the given ranks.

    ``passthrough_cols`` lists additional group-level histogram columns to include in the result.
    """
    rank_predicate = " OR ".join(map(_contains_rank_sql, ranks.values()))
    limit = max_group_rows(values.sparkSession)
    bins = initial_bins = materialize(
        bins.filter(f"count = 0 OR {rank_predicate}").select(
            *by, *_BIN_COLUMNS, *passthrough_cols
        )
    )
    while not bins.filter(f"low < high AND size > {limit}").isEmpty():
        bins = materialize(_refine_bins(values, bins, by, limit).filter(rank_predicate))
    if not bins.filter("low < high").isEmpty():
        bins = _refine_bins(values, bins, by, limit).filter(rank_predicate)
    group_stats = initial_bins.select(*by, "count", *passthrough_cols)
    return (
        bins.unionByName(group_stats, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            *[F.max(name).alias(name) for name in ("count", *passthrough_cols)],
            *_rank_value_aggregates(ranks),
        )
    )


def _refine_bins(
    values: DataFrame, bins: DataFrame, by: Sequence[str], limit: int
) -> DataFrame:
    """Split each multi-value bin by distinct value, or into ``limit`` sub-bins if it is large.

    Values are scaled before subtraction to avoid overflow. Integers that are too close to be
    distinguished as doubles each get their own sub-bin.
    """
    scale = "greatest(abs(double(low)), abs(double(high)))"
    fraction = (
        f"try_divide(value / {scale} - low / {scale}, high / {scale} - low / {scale})"
    )
    sub_bin = expr(
        f"coalesce(IF(size > {limit}, floor({fraction} * {limit}), NULL), value) AS part"
    )
    refined_bins = (
        join_lookup(_assign_bins(values), bins, [*by, "bin"], "inner")
        .filter("low < high AND value BETWEEN low AND high")
        .groupBy(*by, "bin", "count", col("before").alias("start"), sub_bin)
        .agg(*map(expr, _EXTENT_AGGREGATES))
        .withColumn("before", _preceding_count(by))
    )
    single_value_bins = bins.filter("low = high")
    return single_value_bins.select(*by, *_BIN_COLUMNS).unionByName(
        refined_bins.select(*by, *_BIN_COLUMNS)
    )


def _assign_bins(values: DataFrame) -> DataFrame:
    """Add the initial histogram's ``bin`` column, unless it already exists."""
    if "bin" in values.columns:
        return values
    return values.withColumn("bin", round_to_significant_bits("value", _BIN_BITS))


def _preceding_count(by: Sequence[str]) -> Column:
    cumulative_window = (
        group_window(by).orderBy("low").rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(cumulative_window) + expr("start - size")


def _contains_rank_sql(rank: str) -> str:
    return f"({rank}) BETWEEN before AND before + size - 1"


def _rank_value_aggregates(ranks: Ranks) -> list[Column]:
    return [
        expr(f"max(low) FILTER (WHERE {_contains_rank_sql(rank)})").alias(name)
        for name, rank in ranks.items()
    ]
