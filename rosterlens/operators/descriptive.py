"""Summary metrics and distributions of salary and performance ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, count, try_divide, zeroifnull

from rosterlens.functions.numbers import finite_or_null
from rosterlens.operators.attrition import outcome_count_aggs
from rosterlens.operators.quantiles import StatsByMeasure, Measure, describe_together

# SQL predicate for each bucket of the rating distribution.
RATING_BUCKETS = {
    "below_2": "value < 2",
    "from_2_to_3": "value >= 2 AND value < 3",
    "from_3_to_4": "value >= 3 AND value < 4",
    "from_4": "value >= 4",
}

# Overview means, as output column -> (source column, decimal places).
_MEANS = {
    "avg_satisfaction": ("employee_satisfaction", 2),
    "avg_tenure": ("years_at_company", 2),
    "avg_salary": ("salary", 0),
}


def compute_overview(df: DataFrame) -> DataFrame:
    """Return one row with employee count, attrition rate and mean satisfaction, tenure and salary."""
    return overview_from_sums(df.agg(*overview_aggregates()))


def overview_aggregates() -> list[Column]:
    """Return the overview's partial aggregates, which are additive and can be computed per group."""
    mean_aggs = [
        agg_func(finite_or_null(column)).alias(f"{column}_{agg_name}")
        for column, _ in _MEANS.values()
        for agg_name, agg_func in (("sum", F.sum), ("count", count))
    ]
    return [count("*").alias("employees"), *outcome_count_aggs(), *mean_aggs]


def overview_from_sums(sums_df: DataFrame) -> DataFrame:
    def ratio_of_sums(numerator: str, denominator: str, decimals: int) -> Column:
        return bround(try_divide(F.sum(numerator), F.sum(denominator)), decimals)

    return sums_df.agg(
        zeroifnull(F.sum("employees")).alias("total_employees"),
        ratio_of_sums("attritions", "headcount", 4).alias("overall_attrition_rate"),
        *[
            ratio_of_sums(f"{column}_sum", f"{column}_count", decimals).alias(name)
            for name, (column, decimals) in _MEANS.items()
        ],
    )


def salary_measures(where: str = "true") -> dict[str, Measure]:
    return {
        "salaries": Measure("salary", where=where),
        "department_salaries": Measure("salary", ["department"], where=where),
    }


def salary_statistics(df: DataFrame, stats: StatsByMeasure | None = None) -> DataFrame:
    """Compute salary statistics overall and per department.

    Department means, medians and standard deviations are rounded to whole numbers. To reuse a
    shared scan, pass the precomputed results for ``salary_measures`` as ``stats``.
    """
    stats = stats or describe_together(df, salary_measures())
    summary_cols = ("mean", "median", "std")
    range_cols = ("min", "max")
    overall_df = stats["salaries"].selectExpr(
        "'overall' AS scope",
        "'all' AS department",
        "count AS salary_count",
        *[f"{name} AS {name}_salary" for name in (*summary_cols, *range_cols)],
    )
    department_df = stats["department_salaries"].selectExpr(
        "'department' AS scope",
        "department",
        "count AS salary_count",
        *[f"bround({name}) AS {name}_salary" for name in summary_cols],
        *[f"{name} AS {name}_salary" for name in range_cols],
    )
    return overall_df.unionByName(department_df)


def rating_measures(
    rating_col: str = "last_performance_rating", where: str = "true"
) -> dict[str, Measure]:
    return {"ratings": Measure(rating_col, buckets=RATING_BUCKETS, where=where)}


def rating_distribution(
    df: DataFrame, stats: StatsByMeasure | None = None
) -> DataFrame:
    """Return one row with the latest rating's mean, median, sample stddev and bucket counts.

    Pass precomputed ``stats`` for ``rating_measures`` to use another rating column or a shared scan.
    """
    stats = stats or describe_together(df, rating_measures())
    return stats["ratings"].selectExpr(
        *[f"{name} AS {name}_rating" for name in ("mean", "median", "std")],
        *RATING_BUCKETS,
    )
