"""Salary statistics and pay gaps by gender. Payroll records are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, greatest, isnotnull, lit, when

from rosterlens.functions.numbers import percent_below
from rosterlens.operators.payroll import REQUIRED_COLUMNS, aggregate_payroll
from rosterlens.operators.quantiles import describe, describe_many
from rosterlens.runtime.joins import join_group_stats
from rosterlens.runtime.summaries import materialize
from rosterlens.sources.schemas import can_run_step, require_columns
from rosterlens.vocabulary import FEMALE, GENDERS, MALE


def gender_pay_gap(records: DataFrame) -> DataFrame:
    """Compute salary statistics per gender and each mean's percentage gap to the highest mean."""
    require_columns(records, REQUIRED_COLUMNS)
    gender_stats = materialize(describe(records, "salary", ["gender"]))
    joined = join_group_stats(
        gender_stats, gender_stats.agg(F.max("mean").alias("best")), by=()
    )
    return joined.select(
        "gender",
        *[col(name).alias(f"{name}_salary") for name in ("mean", "median", "std")],
        col("count").alias("salary_count"),
        bround(percent_below("mean", "best"), 2).alias("gap_percent"),
    )


def salary_distribution(records: DataFrame) -> DataFrame:
    """Compute salary statistics by gender and job level."""
    require_columns(records, REQUIRED_COLUMNS)
    return describe(records, "salary", ["gender", "job_level"]).selectExpr(
        "gender",
        "job_level",
        *[
            f"{name} AS {name}_salary"
            for name in ("mean", "median", "std", "min", "max")
        ],
        "count AS salary_count",
    )


def pay_gap_by_level(distribution: DataFrame) -> DataFrame:
    """Pivot a ``salary_distribution`` result by gender and add the mean pay gaps."""
    stats = distribution.withColumnsRenamed(
        {"salary_count": "count", "mean_salary": "mean", "median_salary": "median"}
    )
    return _with_gaps(_pivot_genders(stats, "job_level", GENDERS, ("mean", "median")))


def mean_pay_gap(records: DataFrame, by: str) -> DataFrame:
    """Compare mean pay across genders for each value of ``by``.

    Returns no rows if that column is missing. ``records`` may be raw or pre-aggregated payroll data.
    """
    if not can_run_step(f"the pay gap by {by}", records, by):
        records = records.withColumn(by, lit(None).cast("string"))
    stats = aggregate_payroll(
        records.dropna(subset=[by, "gender"]), [by, "gender"]
    ).selectExpr(
        by,
        "gender",
        "salary_count AS count",
        "try_divide(salary_sum, salary_count) AS mean",
    )
    return _with_gaps(_pivot_genders(stats, by, GENDERS, ("mean",)))


def pay_gap_by_entity(records: DataFrame, entity_col: str = "entity_id") -> DataFrame:
    """Compute unrounded mean and median female-to-male pay gaps per company, regardless of size."""
    require_columns(records, (entity_col, "gender", "salary"))
    # Keep records of other genders with a null salary so that every company appears in the output.
    is_male_or_female = col("gender").isin(MALE, FEMALE)
    salaries = records.select(
        entity_col,
        when(is_male_or_female, col("gender")).otherwise(MALE).alias("gender"),
        when(is_male_or_female, col("salary")).alias("salary"),
    )
    stat_names = ("mean", "median")
    stats = describe_many(salaries, "salary", [entity_col, "gender"])
    gaps = [
        percent_below(f"{name}_female", f"{name}_male").alias(f"{name}_gap_percent")
        for name in stat_names
    ]
    return _pivot_genders(stats, entity_col, (MALE, FEMALE), stat_names).select(
        "*", *gaps
    )


def _pivot_genders(
    stats: DataFrame, by: str, genders: Sequence[str], stat_names: Sequence[str]
) -> DataFrame:
    """Pivot one row per group and gender into columns such as ``count_male`` and ``mean_female``."""
    aggs = []
    for name in ("count", *stat_names):
        for gender in genders:
            filtered_agg = f"max({name}) FILTER (WHERE gender = '{gender}')"
            value = f"zeroifnull({filtered_agg})" if name == "count" else filtered_agg
            aggs.append(expr(f"{value} AS {name}_{gender.lower().replace('-', '_')}"))
    return stats.groupBy(by).agg(*aggs)


def _with_gaps(means: DataFrame) -> DataFrame:
    """Add the male mean's percentage gap to the higher mean, and the signed female-to-male gap."""
    higher_mean = when(isnotnull("mean_female"), greatest("mean_male", "mean_female"))
    return means.withColumns(
        {
            "gap_percent": bround(percent_below("mean_male", higher_mean), 2),
            "gap_vs_male_percent": bround(percent_below("mean_female", "mean_male"), 2),
        }
    )
