"""Group fairness metrics: independence tests and the four-fifths rule.

Inputs come from ``attrition_counts``, which can count any binary outcome. Dimension-level statistics
are computed in a single aggregation, so the groups are never collected or sorted.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from rosterlens.functions.significance import (
    SIGNIFICANCE_LEVEL,
    below_four_fifths,
    chi_square_tail,
    two_proportion_z,
    two_sided_normal_tail,
)
from rosterlens.operators.attrition import COUNTS_SCHEMA, DIMENSIONS
from rosterlens.runtime.joins import join_lookup
from rosterlens.runtime.summaries import (
    coalesce_if_small,
    create_local_table,
    materialize,
)

# Dimensions checked against the four-fifths rule.
PROTECTED_DIMENSIONS = ("gender", "department", "level")

RATIO_COLUMNS = ("bias_ratio", "impact_ratio", "potential_adverse_impact")
CHI_SQUARE_COLUMNS = ("chi2", "degrees_of_freedom", "p_value")
COLUMN_NOT_FOUND = "column not found"


def compute_dimension_stats(
    counts_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return one row per dimension with Pearson's test of group versus outcome and rate ratios.

    Yates' correction is applied with one degree of freedom. A single group or outcome cannot be
    tested and yields a statistic of 0 and a p-value of 1. ``bias_ratio`` is the maximum rate
    divided by the minimum. ``impact_ratio`` is its inverse and is subject to the four-fifths rule.
    """
    # Add a zero-count placeholder group so that dimensions with no data still get an output row.
    placeholders = [(name, None, 0, 0) for name in dimensions]
    group_rate = when(col("headcount") > 0, _rate_struct("attritions", "headcount"))
    aggregated_df = (
        counts_df.filter(col("dimension").isin(list(dimensions)))
        .unionByName(
            create_local_table(counts_df.sparkSession, placeholders, COUNTS_SCHEMA)
        )
        .groupBy("dimension")
        .agg(
            F.sum("headcount").alias("rows_used"),
            expr("try_divide(sum(attritions), sum(headcount)) AS share"),
            F.sum(group_rate["events"] * group_rate["rate"]).alias("squares"),
            count(group_rate).alias("groups"),
            F.min(group_rate).alias("lowest"),
            F.max(group_rate).alias("highest"),
        )
    )
    # For a binary outcome, chi-square is the between-group sum of squares over the Bernoulli variance.
    weight_sql = "(double(lowest.size) * highest.size / rows_used)"
    yates_sql = f"pow(greatest((highest.rate - lowest.rate) * {weight_sql} - 0.5, 0), 2) / {weight_sql}"
    sum_squares_sql = (
        f"IF(groups = 2, {yates_sql}, greatest(squares - rows_used * share * share, 0))"
    )
    chi2_df = aggregated_df.selectExpr(
        "*",
        "int(IF(share > 0 AND share < 1, groups - 1, 0)) AS degrees_of_freedom",
        f"IF(degrees_of_freedom > 0, {sum_squares_sql} / (share * (1 - share)), 0) AS chi2",
    )
    p_value = coalesce(chi_square_tail("chi2", "degrees_of_freedom"), lit(1.0))
    min_rate = col("lowest")
    max_rate = col("highest")
    return chi2_df.select(
        "dimension",
        "rows_used",
        bround("chi2", 4).alias("chi2"),
        "degrees_of_freedom",
        bround(p_value, 6).alias("p_value"),
        (p_value < SIGNIFICANCE_LEVEL).alias("significant_at_005"),
        bround(_rate_ratio(max_rate, min_rate), 3).alias("bias_ratio"),
        bround(_rate_ratio(min_rate, max_rate), 3).alias("impact_ratio"),
        _is_adverse(min_rate, max_rate).alias("potential_adverse_impact"),
    )


def independence_tests(
    counts_df: DataFrame,
    input_cols: Collection[str],
    features: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Test whether the outcome is independent of each feature, returning one row per feature.

    Features missing from ``input_cols`` get null statistics, and an ``error`` column is added
    with the reason.
    """
    column_exists = col("dimension").isin(list(input_cols))
    result_cols = {
        name: when(column_exists, col(name))
        for name in ("rows_used", *CHI_SQUARE_COLUMNS)
    }
    result_cols["significant_at_005"] = when(column_exists, col("significant_at_005"))
    if not set(features) <= set(input_cols):
        result_cols["error"] = when(~column_exists, COLUMN_NOT_FOUND)
    results_df = compute_dimension_stats(counts_df, features).withColumns(result_cols)
    return results_df.select(col("dimension").alias("feature"), *result_cols)


def bias_ratios(
    counts_df: DataFrame, dimensions: Sequence[str] = PROTECTED_DIMENSIONS
) -> DataFrame:
    """Return each group's rate with the ratios between its dimension's highest and lowest rates."""
    groups_df = _with_dimension_stats(materialize(counts_df), dimensions)
    return groups_df.select(
        col("dimension").alias("group_column"), "group_value", "rate", *RATIO_COLUMNS
    )


def compare_groups(
    counts_df: DataFrame,
    dimensions: Sequence[str],
    reference_groups: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each group's rate, dimension statistics and pooled z-test against a reference group.

    ``reference_groups`` maps a dimension to its reference. The default is the largest group, with
    ties broken by name. Test results are null for the reference itself, or if it is missing.
    """
    counts_df = materialize(counts_df)
    reference_name = lit(None).cast("string")
    for dimension, group in (reference_groups or {}).items():
        reference_name = when(col("dimension") == dimension, group).otherwise(
            reference_name
        )

    size = col("headcount")
    events = col("attritions")
    group_name = col("group_value")
    largest_group = min_by(struct(group_name, size, events), struct(-size, group_name))
    candidates_df = coalesce_if_small(counts_df).filter(
        group_name == coalesce(reference_name, group_name)
    )
    references_df = materialize(
        candidates_df.groupBy("dimension").agg(largest_group.alias("other"))
    )

    reference = col("other")
    z = two_proportion_z(events, size, reference["attritions"], reference["headcount"])
    results_df = (
        _with_dimension_stats(counts_df, dimensions)
        .join(broadcast(references_df), "dimension", "left")
        .withColumn("compared_with", coalesce(reference_name, reference["group_value"]))
        .withColumn("z", when(group_name != reference["group_value"], z))
    )
    rounded_cols = {
        "z_stat": bround("z", 4),
        "z_p_value": bround(two_sided_normal_tail("z"), 4),
    }
    return results_df.withColumns(rounded_cols).drop("z", "other")


def with_impact_ratio(
    groups_df: DataFrame, partition_col: str, events_col: str, size_col: str
) -> DataFrame:
    """Compare each group's rate (``events_col / size_col``) with the maximum per ``partition_col``.

    Adds ``impact_ratio``, which is null if the maximum rate is 0, and ``potential_adverse_impact``,
    which is true when that ratio is strictly below four fifths.
    """
    groups_df = materialize(groups_df)
    group_rate = _rate_struct(events_col, size_col)
    max_rate = col("_top")
    max_rates_df = materialize(
        coalesce_if_small(groups_df)
        .groupBy(partition_col)
        .agg(F.max(group_rate).alias("_top"))
    )
    return join_lookup(groups_df, max_rates_df, [partition_col]).select(
        *groups_df.columns,
        _rate_ratio(group_rate, max_rate).alias("impact_ratio"),
        _is_adverse(group_rate, max_rate).alias("potential_adverse_impact"),
    )


def _with_dimension_stats(counts_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    stats_df = materialize(compute_dimension_stats(counts_df, dimensions))
    groups_df = counts_df.filter("headcount > 0").join(broadcast(stats_df), "dimension")
    return groups_df.withColumn("rate", expr("bround(attritions / headcount, 4)"))


def _rate_struct(events_col: str, size_col: str) -> Column:
    """Build a struct of a rate and its raw counts, so comparisons can avoid rounding error."""
    return expr(
        f"struct({events_col} / {size_col} AS rate, {events_col} AS events, {size_col} AS size)"
    )


def _rate_ratio(rate: Column, reference: Column) -> Column:
    return try_divide(
        rate["events"] * 1.0 * reference["size"],
        reference["events"] * 1.0 * rate["size"],
    )


def _is_adverse(rate: Column, max_rate: Column) -> Column:
    return below_four_fifths(
        rate["events"], rate["size"], max_rate["events"], max_rate["size"]
    )
