"""Reports on the rule-based attrition risk score. ``scored_df`` needs ``attrition_risk_score``."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    isnull,
    row_number,
    try_divide,
)

from rosterlens.functions.numbers import safe_divide
from rosterlens.functions.significance import two_proportion_z
from rosterlens.operators.attrition import (
    LABELLED_PREDICATE,
    aggregate_by_dimension,
    outcome_count_aggs,
)
from rosterlens.operators.fairness import PROTECTED_DIMENSIONS, with_impact_ratio
from rosterlens.operators.features import HIGH_RISK_SCORE, RISK_FACTORS
from rosterlens.operators.preparation import add_attrition
from rosterlens.runtime.summaries import create_local_table

_HIGH_RISK_COUNT = f"count_if(attrition_risk_score >= {HIGH_RISK_SCORE}) AS high_risk"


def risk_aggregates() -> list[Column]:
    """Return the ``employees``, ``mean_risk_score`` and ``high_risk`` aggregate expressions."""
    return [
        count("attrition_risk_score").alias("employees"),
        avg("attrition_risk_score").alias("mean_risk_score"),
        expr(_HIGH_RISK_COUNT),
    ]


def observe_risk_metrics(scored_df: DataFrame, observation: Observation) -> DataFrame:
    """Record ``risk_aggregates`` in ``observation`` when the first action runs on the result."""
    return scored_df.observe(observation, *risk_aggregates())


def risk_summary(scored_df: DataFrame) -> DataFrame:
    """Return the mean score and high-risk share, overall and for each non-null department."""
    scores = scored_df.select("department", "attrition_risk_score")
    # A rollup of empty input has no grand total. A null row forces one without affecting metrics.
    placeholder = create_local_table(
        scored_df.sparkSession, [(None, None)], scores.schema.toNullable()
    )
    return (
        scores.union(placeholder)
        .rollup("department")
        .agg(expr("grouping(department) = 1 AS overall"), *risk_aggregates())
        .filter("overall OR department IS NOT NULL")
        .selectExpr(
            "IF(overall, 'all', 'department') AS scope",
            "IF(overall, 'all', department) AS department",
            "employees",
            "mean_risk_score",
            "high_risk",
            "try_divide(high_risk, employees) AS high_risk_share",
        )
    )


def top_risks(scored_df: DataFrame, employees: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` highest-risk active employees per department, breaking ties by lower id.

    Spark applies the rank limit in each map task, so a large department is not sorted in one task.
    """
    active_employees = employees.filter("is_active").select("employee_id", "manager_id")
    window = Window.partitionBy("department").orderBy(
        desc("attrition_risk_score"), "employee_id"
    )
    return (
        scored_df.filter("department IS NOT NULL")
        .select("employee_id", "department", "job_level", "attrition_risk_score")
        .join(active_employees, "employee_id")
        .select(
            "department",
            row_number().over(window).alias("risk_rank"),
            "employee_id",
            "job_level",
            "manager_id",
            "attrition_risk_score",
        )
        .filter(col("risk_rank") <= top_n)
    )


def backtest(scored_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each score's attrition rate, and its precision and recall when used as a threshold.

    Seven binary factors give at most 128 distinct scores, so the running totals use a tiny table.
    """
    score_counts = (
        scored_df.select("employee_id", "attrition_risk_score")
        .join(_get_attrition_labels(employees), "employee_id")
        .groupBy("attrition_risk_score")
        .agg(*outcome_count_aggs())
    )
    total_window = Window.partitionBy(isnull("attrition_risk_score"))
    cumulative_window = total_window.orderBy(desc("attrition_risk_score"))
    flagged = F.sum("headcount").over(cumulative_window)
    true_positives = F.sum("attritions").over(cumulative_window)
    return score_counts.withColumns(
        {
            "attrition_rate": expr("attritions / headcount"),
            "flagged": flagged,
            "precision": true_positives / flagged,
            "recall": safe_divide(
                true_positives, F.sum("attritions").over(total_window), 0.0
            ),
        }
    )


def factor_lift(features_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Compare attrition between employees with and without each risk factor.

    ``features_df`` has a 0/1 column per factor. A ``lift`` near 1, or a small ``z_stat``,
    indicates that the data does not support the factor's weight in the score.
    """
    group_counts = aggregate_by_dimension(
        features_df.join(_get_attrition_labels(employees), "employee_id"),
        RISK_FACTORS,
        *outcome_count_aggs(),
    )
    count_exprs = {
        f"{metric}_{suffix}": f"sum(IF(group_value = '{value}', {metric}, 0))"
        for suffix, value in (("with", 1), ("without", 0))
        for metric in ("attritions", "headcount")
    }
    factor_counts = group_counts.groupBy(col("dimension").alias("factor")).agg(
        *[expr(count_expr).alias(name) for name, count_expr in count_exprs.items()]
    )
    rate_with = try_divide("attritions_with", "headcount_with")
    rate_without = try_divide("attritions_without", "headcount_without")
    return factor_counts.withColumns(
        {
            "lift": try_divide(rate_with, rate_without),
            "z_stat": two_proportion_z(*map(col, count_exprs)),
        }
    )


def adverse_impact(scored_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Apply the four-fifths rule to the high-risk flag for the protected groups in ``employees``."""
    joined_df = scored_df.select("employee_id", "attrition_risk_score").join(
        employees, "employee_id"
    )
    count_aggs = [count("*").alias("headcount"), expr(_HIGH_RISK_COUNT)]
    group_counts = aggregate_by_dimension(joined_df, PROTECTED_DIMENSIONS, *count_aggs)
    group_rates = group_counts.withColumn(
        "high_risk_rate", expr("high_risk / headcount")
    )
    return with_impact_ratio(group_rates, "dimension", "high_risk", "headcount")


def _get_attrition_labels(employees: DataFrame) -> DataFrame:
    return (
        add_attrition(employees)
        .filter(LABELLED_PREDICATE)
        .select("employee_id", "attrition")
    )
