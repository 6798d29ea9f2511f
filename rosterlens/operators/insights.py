"""Pay-equity findings that exceed the reporting thresholds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, expr, format_string

from rosterlens.operators.expected_pay import equity_scores, status_counts
from rosterlens.operators.pay_gaps import mean_pay_gap
from rosterlens.operators.payroll import (
    REQUIRED_COLUMNS,
    build_report_aggregates,
    aggregate_payroll,
)
from rosterlens.operators.promotion import promotion_rates
from rosterlens.operators.representation import representation_by_level
from rosterlens.runtime.parallel import run_concurrently
from rosterlens.runtime.summaries import create_local_table, materialize
from rosterlens.sources.schemas import require_columns
from rosterlens.vocabulary import FEMALE, MALE

# Threshold that each kind of finding must exceed, in percent or percentage points.
THRESHOLDS = {
    "overall_gap": 0.5,
    "level_gap": 1.0,
    "underpaid": 10.0,
    "promotion_gap": 2.0,
}

_SCHEMA = "kind string, subject string, value double, sentence string"
_NO_FINDINGS_ROW = (
    "none",
    "all",
    None,
    "No pay, promotion or representation gap passes its threshold.",
)


def pay_equity_insights(records: DataFrame) -> DataFrame:
    """Return one row per finding with its value and message, or a placeholder row if there are none.

    The payroll is scanned twice: once to build the aggregates behind all statistics, and once to
    count the records that are underpaid according to the model fitted on those aggregates.
    """
    require_columns(records, REQUIRED_COLUMNS)
    aggregates = build_report_aggregates(records)
    finding_dfs = run_concurrently(
        records.sparkSession,
        [
            lambda: materialize(_overall_gap_findings(aggregates)),
            lambda: materialize(_level_gap_findings(aggregates)),
            lambda: materialize(
                _underpaid_findings(equity_scores(records, fit_on=aggregates))
            ),
            lambda: materialize(_promotion_gap_findings(aggregates)),
            lambda: materialize(_representation_findings(aggregates)),
        ],
    )
    if all(findings.isEmpty() for findings in finding_dfs):
        return create_local_table(records.sparkSession, [_NO_FINDINGS_ROW], _SCHEMA)
    return reduce(DataFrame.unionByName, finding_dfs)


def _overall_gap_findings(aggregates: DataFrame) -> DataFrame:
    means = _compare_genders(
        aggregate_payroll(aggregates, ["gender"]),
        "try_divide(salary_sum, salary_count)",
    )
    return _build_findings(
        means.filter("men > 0"),
        "overall_gap",
        subject="ahead",
        value="try_divide(100 * abs(men - women), men)",
        wording="%s staff are paid more on average, by %.1f%% of the mean salary of men.",
    )


def _level_gap_findings(aggregates: DataFrame) -> DataFrame:
    return _build_findings(
        mean_pay_gap(aggregates, "job_level"),
        "level_gap",
        subject="job_level",
        value="greatest(gap_percent, gap_vs_male_percent)",
        wording="At the level %s, the mean salaries of men and women are %.1f%% apart.",
    )


def _underpaid_findings(scores: DataFrame) -> DataFrame:
    return _build_findings(
        status_counts(scores, ["gender"]),
        "underpaid",
        subject="gender",
        value="try_divide(100 * underpaid, total)",
        wording="Among %s staff, %.1f%% are underpaid for their level and department.",
    )


def _promotion_gap_findings(aggregates: DataFrame) -> DataFrame:
    # The rates have two decimals, so rounding their difference only removes floating-point error.
    return _build_findings(
        _compare_genders(promotion_rates(aggregates), "promotion_rate"),
        "promotion_gap",
        subject="ahead",
        value="bround(abs(men - women), 2)",
        wording="%s staff are promoted more often, by %.1f percentage points.",
    )


def _representation_findings(aggregates: DataFrame) -> DataFrame:
    is_significant = (
        not representation_by_level(aggregates).filter("significant").isEmpty()
    )
    message = (
        "The genders are spread over the job levels more unevenly than chance explains."
    )
    findings = [("representation", "all", None, message)] if is_significant else []
    return create_local_table(aggregates.sparkSession, findings, _SCHEMA)


def _compare_genders(gender_stats: DataFrame, metric_expr: str) -> DataFrame:
    """Pivot a metric into one row with ``men``, ``women`` and the higher-valued gender (``ahead``)."""
    return gender_stats.selectExpr(
        f"max({metric_expr}) FILTER (WHERE gender = '{MALE}') AS men",
        f"max({metric_expr}) FILTER (WHERE gender = '{FEMALE}') AS women",
    ).withColumn("ahead", expr(f"IF(men > women, '{MALE}', '{FEMALE}')"))


def _build_findings(
    stats: DataFrame, kind: str, subject: str, value: str, wording: str
) -> DataFrame:
    return (
        stats.selectExpr(
            f"'{kind}' AS kind", f"{subject} AS subject", f"{value} AS value"
        )
        .filter(col("value") > THRESHOLDS[kind])
        .withColumn("sentence", format_string(wording, "subject", bround("value", 1)))
    )
