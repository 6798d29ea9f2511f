"""Per-group summary statistics, with exact quantiles for groups of any size.

Spark's ``percentile`` processes a whole group in one task, so it is only used for groups whose row
count is known to be small. All others use the rank search in ``rosterlens.operators.ranks``.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from rosterlens.functions.numbers import ColumnOrName, finite_or_null
from rosterlens.operators.ranks import histogram, search, group_window
from rosterlens.runtime.joins import join_lookup
from rosterlens.runtime.limits import max_group_rows
from rosterlens.runtime.parallel import run_concurrently
from rosterlens.runtime.summaries import create_local_table, materialize

Quantiles = Mapping[str, float]
Buckets = Mapping[str, str]
StatsByMeasure = Mapping[str, DataFrame]

MEDIAN: Quantiles = MappingProxyType({"median": 0.5})
_NO_BUCKETS: Buckets = MappingProxyType({})

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000

_STAT_FUNCTIONS = {
    "count": count,
    "min": F.min,
    "max": F.max,
    "mean": avg,
    "std": stddev_samp,
}


class Measure(NamedTuple):
    """Arguments for one ``describe`` call, applied to rows matching the SQL predicate ``where``."""

    value: ColumnOrName
    by: Sequence[str] = ()
    quantiles: Quantiles = MEDIAN
    buckets: Buckets = _NO_BUCKETS
    where: str = "true"


def group_quantiles(
    rows: DataFrame,
    measure: ColumnOrName,
    by: Sequence[str],
    quantiles: Quantiles,
    exact: bool = True,
) -> DataFrame:
    """Return the keys ``by`` and the named quantiles of the measure's finite values per group.

    Returns one row if there are no keys. Rows with a null key are excluded. Exact quantiles
    interpolate linearly at position ``q * (n - 1)``; approximate ones are within 0.05% of that rank.
    """
    values = _select_values(rows, measure, by)
    if exact:
        return _search_quantiles(
            values, histogram(values, by), by, _to_sql_literals(quantiles)
        )
    return values.groupBy(*by).agg(*_percentiles(quantiles, exact))


def describe(
    rows: DataFrame,
    measure: ColumnOrName,
    by: Sequence[str] = (),
    quantiles: Quantiles = MEDIAN,
    buckets: Buckets = _NO_BUCKETS,
    exact: bool = True,
) -> DataFrame:
    """Return ``group_quantiles`` plus ``count``, ``min``, ``max``, ``mean`` and the sample ``std``.

    ``buckets`` maps names to SQL predicates on the ``value`` column, whose matches are counted.
    No scans are needed beyond those for the quantiles.
    """
    values = _select_values(rows, measure, by)
    if exact:
        return _describe_by_search(values, by, _to_sql_literals(quantiles), buckets)
    return _describe_in_one_pass(values, by, quantiles, buckets, exact)


def describe_together(
    rows: DataFrame, measures: Mapping[str, Measure]
) -> StatsByMeasure:
    """Return a materialized, exact ``describe`` result per measure, sharing scans across measures.

    Each row is unpivoted to one value per measure, and a single search is keyed by measure and
    group. A quantile or bucket name must have the same definition in all measures.
    """
    if not measures:
        return {}
    specs = list(measures.values())
    keys = list(dict.fromkeys(key for measure in specs for key in measure.by))

    def build_measure_struct(index: int, measure: Measure) -> Column:
        key_cols = [when(lit(key in measure.by), col(key)).alias(key) for key in keys]
        predicate = " AND ".join(
            [f"({measure.where})", *(f"{key} IS NOT NULL" for key in measure.by)]
        )
        group_key = when(
            expr(predicate), struct(lit(index).alias("_measure"), *key_cols)
        )
        return struct(
            group_key.alias("_group"), finite_or_null(measure.value).alias("value")
        )

    def build_fraction_sql(name: str, fraction: str) -> str:
        indices = [
            str(index) for index, spec in enumerate(specs) if name in spec.quantiles
        ]
        return f"IF(_group._measure IN ({', '.join(indices)}), {fraction}, NULL)"

    structs = array(
        *[build_measure_struct(index, measure) for index, measure in enumerate(specs)]
    )
    values = rows.select(inline(structs)).filter("_group IS NOT NULL")
    quantiles = _to_sql_literals(
        {name: q for spec in specs for name, q in spec.quantiles.items()}
    )
    fractions = {
        name: build_fraction_sql(name, fraction) for name, fraction in quantiles.items()
    }
    buckets = {
        name: condition for spec in specs for name, condition in spec.buckets.items()
    }
    all_stats = materialize(_describe_by_search(values, ["_group"], fractions, buckets))

    def extract_stats(index: int, measure: Measure) -> DataFrame:
        stat_names = [*_STAT_FUNCTIONS, *measure.buckets, *measure.quantiles]
        measure_df = all_stats.filter(f"_group._measure = {index}")
        stats = measure_df.select(*[f"_group.{key}" for key in measure.by], *stat_names)
        if measure.by or not stats.isEmpty():
            return materialize(stats)
        default_row = [
            0 if name in ("count", *measure.buckets) else None for name in stat_names
        ]
        return create_local_table(rows.sparkSession, [default_row], stats.schema)

    jobs = [
        partial(extract_stats, index, measure) for index, measure in enumerate(specs)
    ]
    return dict(zip(measures, run_concurrently(rows.sparkSession, jobs), strict=True))


def describe_many(
    rows: DataFrame,
    measure: ColumnOrName,
    by: Sequence[str],
    quantiles: Quantiles = MEDIAN,
) -> DataFrame:
    """Compute ``describe`` statistics for high-cardinality grouping keys, such as companies.

    Rows are counted per group first, and only large groups use the rank search.
    """
    values = _select_values(rows, measure, by)
    too_large = col("count") > max_group_rows(rows.sparkSession)
    large_keys = materialize(values.groupBy(*by).count().filter(too_large).select(*by))
    if large_keys.isEmpty():
        return _describe_in_one_pass(values, by, quantiles)
    large_stats = _describe_by_search(
        join_lookup(values, large_keys, by, "semi"), by, _to_sql_literals(quantiles)
    )
    small_stats = _describe_in_one_pass(
        join_lookup(values, large_keys, by, "anti"), by, quantiles
    )
    return small_stats.unionByName(large_stats)


def _select_values(
    rows: DataFrame, measure: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    valid_df = rows.dropna(subset=list(by)) if by else rows
    return valid_df.select(*by, finite_or_null(measure).alias("value"))


def _to_sql_literals(quantiles: Quantiles) -> dict[str, str]:
    return {name: f"{fraction!r}D" for name, fraction in quantiles.items()}


def _percentiles(quantiles: Quantiles, exact: bool) -> list[Column]:
    fractions = list(quantiles.values())
    if exact:
        percentiles = percentile("value", fractions)
    else:
        percentiles = percentile_approx("value", fractions, _SKETCH_ACCURACY)
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]


def _bucket_counts(buckets: Buckets) -> list[Column]:
    return [
        count_if(expr(condition)).alias(name) for name, condition in buckets.items()
    ]


def _describe_in_one_pass(
    values: DataFrame,
    by: Sequence[str],
    quantiles: Quantiles,
    buckets: Buckets = _NO_BUCKETS,
    exact: bool = True,
) -> DataFrame:
    stat_aggs = [
        agg_func("value").alias(name) for name, agg_func in _STAT_FUNCTIONS.items()
    ]
    extra_aggs = [*_bucket_counts(buckets), *_percentiles(quantiles, exact)]
    return values.groupBy(*by).agg(*stat_aggs, *extra_aggs)


def _describe_by_search(
    values: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, str],
    buckets: Buckets = _NO_BUCKETS,
) -> DataFrame:
    """Combine per-bin aggregates into group statistics, avoiding an extra scan of the input."""
    moments = (F.sum("value").alias("total"), var_pop("value").alias("variance"))
    bins = histogram(values, by, *moments, *_bucket_counts(buckets))
    window = group_window(by)
    stat_cols = {
        "min": F.min("low").over(window),
        "max": F.max("high").over(window),
        "mean": try_divide(F.sum("total").over(window), "count"),
        **{name: F.sum(name).over(window) for name in buckets},
    }
    sum_of_squares = F.sum(
        expr("size * (variance + pow(try_divide(total, size) - mean, 2))")
    )
    stddev = sqrt(try_divide(sum_of_squares.over(window), col("count") - 1))
    bins = bins.withColumns(stat_cols).withColumn("std", stddev)
    stats = _search_quantiles(
        values, bins, by, fractions, carried=["count", *stat_cols, "std"]
    )
    return stats.fillna(0, ["count", *buckets])


def _search_quantiles(
    values: DataFrame,
    bins: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Find the two values around each quantile, and interpolate as Spark's ``percentile`` does."""
    ranks, interpolated = {}, {}
    for name, fraction in fractions.items():
        position = f"(count - 1) * {fraction}"
        lower = f"{name}_below"
        upper = f"{name}_above"
        ranks |= {lower: f"floor({position})", upper: f"ceil({position})"}
        weighted_sum = f"({ranks[upper]} - {position}) * {lower} + ({position} - {ranks[lower]}) * {upper}"
        interpolated[name] = expr(f"IF({lower} = {upper}, {lower}, {weighted_sum})")
    rank_values = search(
        values, bins, by, ranks, [name for name in carried if name != "count"]
    )
    return rank_values.withColumns(interpolated).select(*by, *carried, *fractions)
