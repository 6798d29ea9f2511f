"""Attrition rates by group. The label ``attrition`` is 1 for leavers and 0 for stayers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    col,
    count_if,
    expr,
    grouping,
    size,
    try_divide,
    when,
)

from rosterlens.functions.bands import TENURE_BANDS
from rosterlens.functions.names import verbatim
from rosterlens.runtime.summaries import (
    create_local_table,
    with_row_number,
    materialize,
)

DIMENSIONS = ("department", "level", "gender", "tenure_band")

# Matches rows with a valid label. Any other value, including null, is excluded from rates.
LABELLED_PREDICATE = "attrition IN (0, 1)"

COUNTS_SCHEMA = (
    "dimension string, group_value string, headcount bigint, attritions bigint"
)


def outcome_count_aggs(outcome_col: str = "attrition") -> list[Column]:
    """Return aggregates for ``headcount`` (rows with a known outcome) and ``attritions``.

    ``outcome_col`` can be any 0/1 or boolean column, such as a promotion flag.
    """
    label = verbatim(outcome_col).try_cast("double")
    return [
        count_if(label.isin(0, 1)).alias("headcount"),
        count_if(label == 1).alias("attritions"),
    ]


def outcome_sum_aggs() -> list[Column]:
    """Return aggregates that roll up ``outcome_count_aggs`` results from finer-grained groups."""
    return [F.sum(name).alias(name) for name in ("headcount", "attritions")]


def with_attrition_rate(counts: DataFrame) -> DataFrame:
    """Add ``attrition_rate`` to outcome counts, rounded to 4 decimals; null if headcount is 0."""
    return counts.withColumn(
        "attrition_rate", bround(try_divide("attritions", "headcount"), 4)
    )


def attrition_by(cases: DataFrame, *group_cols: str) -> DataFrame:
    """Compute headcount, attritions and attrition rate grouped by ``group_cols``."""
    return with_attrition_rate(cases.groupBy(*group_cols).agg(*outcome_count_aggs()))


def aggregate_by_dimension(
    df: DataFrame, dimensions: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each dimension separately in one pass, keyed by ``dimension`` and ``group_value``.

    A row with a null in one dimension still counts in the others. Missing columns yield no groups.
    """
    dimension_exprs = {
        name: col(name).cast("string") if name in df.columns else expr("string(NULL)")
        for name in dimensions
    }
    passthrough_cols = [
        verbatim(name) for name in df.columns if name not in dimension_exprs
    ]
    return (
        df.withColumns(dimension_exprs)
        .unpivot(passthrough_cols, list(dimension_exprs), "dimension", "group_value")
        .filter("group_value IS NOT NULL")
        .groupBy("dimension", "group_value")
        .agg(*aggregates)
    )


def attrition_counts(
    cases: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    outcome_col: str = "attrition",
) -> DataFrame:
    """Count outcomes per group, producing a small table for breakdowns and statistical tests."""
    return aggregate_by_dimension(cases, dimensions, *outcome_count_aggs(outcome_col))


def rank_attrition_rates(
    counts: DataFrame, tenure_bands: Sequence[str] = TENURE_BANDS
) -> DataFrame:
    """Add the attrition rate and its descending rank within each dimension to ``attrition_counts``.

    Empty tenure bands are included and ranked last.
    """
    empty_bands = [("tenure_band", label, 0, 0) for label in tenure_bands]
    zero_filled_counts = (
        counts.unionByName(
            create_local_table(counts.sparkSession, empty_bands, COUNTS_SCHEMA)
        )
        .groupBy("dimension", "group_value")
        .agg(*outcome_sum_aggs())
    )
    order_by = [
        try_divide("attritions", "headcount").desc_nulls_last(),
        col("group_value"),
    ]
    return with_row_number(
        materialize(with_attrition_rate(zero_filled_counts)),
        "dimension",
        order_by,
        "rate_rank",
    )


def attrition_cube(cases: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute attrition for every grouping set of the dimensions, identified by ``grouped_by``.

    Rows with a null in a grouping column are excluded from that grouping set, so a null in the
    output always means 'all values'. Subtotals are rolled up from the finest-grained counts rather
    than from the input rows.
    """
    base_counts = (
        cases.filter(LABELLED_PREDICATE).groupBy(*dimensions).agg(*outcome_count_aggs())
    )
    grouping_set = array(*[when(grouping(name) == 0, name) for name in dimensions])
    cube = base_counts.cube(*dimensions).agg(
        array_compact(grouping_set).alias("subset"), *outcome_sum_aggs()
    )
    non_null_groups = cube.filter(
        size("subset") == size(array_compact(array(*dimensions)))
    )
    grouped_by = expr(
        "IF(size(subset) = 0, 'all', array_join(subset, ',')) AS grouped_by"
    )
    return with_attrition_rate(
        non_null_groups.select(grouped_by, *dimensions, "headcount", "attritions")
    )
