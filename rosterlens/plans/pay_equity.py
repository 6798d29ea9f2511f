"""Build the pay-equity report from payroll records, with one table per section."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import pay_gaps
from rosterlens.operators.expected_pay import equity_scores, status_counts
from rosterlens.operators.insights import pay_equity_insights
from rosterlens.operators.payroll import REQUIRED_COLUMNS, build_report_aggregates
from rosterlens.operators.promotion import promotion_rates, promotion_tests
from rosterlens.operators.representation import representation_by_level
from rosterlens.runtime.filesystem import join_path
from rosterlens.runtime.parallel import run_concurrently
from rosterlens.runtime.scratch import scratch_scope
from rosterlens.runtime.summaries import iter_sorted_rows, materialize
from rosterlens.sources.schemas import (
    PAY_RECORDS,
    get_existing_columns,
    require_columns,
)
from rosterlens.sources.tables import read_input, require_no_path_overlap, write_table

log = logging.getLogger(__name__)

Report = Mapping[str, DataFrame]

SCORE_COLUMNS = (
    "record_id",
    "gender",
    "job_level",
    "salary",
    "expected_salary",
    "equity_score",
    "status",
)

# Maps alternative payroll column names, after normalisation, to their canonical names.
_COLUMN_ALIASES = {
    "joblevel": "job_level",
    "level": "job_level",
    "promotion": "promoted",
    "lastpromotion": "years_since_promotion",
    "yearssincepromotion": "years_since_promotion",
}


def run_pay_equity(
    spark: SparkSession, input_path: str, output_dir: str, line_breaks: bool = True
) -> Report:
    """Build and write all report sections and the ``insights`` table for a payroll extract."""
    records = read_payroll(spark, input_path, line_breaks)
    with scratch_scope():
        report = {**build_report(records), "insights": pay_equity_insights(records)}
        require_no_path_overlap(
            spark, input_path, *[join_path(output_dir, name) for name in report]
        )
        saved_report = write_report(report, output_dir)
    for insight in iter_sorted_rows(saved_report["insights"], "sentence"):
        log.info("%s", insight.sentence)
    return saved_report


def read_payroll(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read payroll records from Parquet or CSV, resolving column aliases such as ``JobLevel``."""
    alias_types = {alias: PAY_RECORDS[name] for alias, name in _COLUMN_ALIASES.items()}
    records = read_input(spark, path, {**PAY_RECORDS, **alias_types}, line_breaks)
    for alias in get_existing_columns(records, _COLUMN_ALIASES):
        if _COLUMN_ALIASES[alias] not in records.columns:
            records = records.withColumnRenamed(alias, _COLUMN_ALIASES[alias])
    return records


def build_report(records: DataFrame) -> Report:
    """Build the report sections, keyed by name.

    The department section is omitted if there is no ``department`` column. Sections that need only
    counts and sums share a single aggregation of the records.
    """
    require_columns(records, REQUIRED_COLUMNS)
    partial_reports = run_concurrently(
        records.sparkSession,
        [
            lambda: {"gender_pay_gap": pay_gaps.gender_pay_gap(records)},
            lambda: _build_level_sections(records),
            lambda: _build_aggregate_sections(records),
        ],
    )
    return {name: df for report in partial_reports for name, df in report.items()}


def write_report(report: Report, output_dir: str) -> Report:
    """Write each section to a Parquet table of the same name and return the saved tables."""
    spark = next(iter(report.values())).sparkSession
    jobs = [
        partial(write_table, df, join_path(output_dir, name))
        for name, df in report.items()
    ]
    saved_report = dict(zip(report, run_concurrently(spark, jobs), strict=True))
    log.info(
        "Wrote %d sections of the pay-equity report to %s",
        len(saved_report),
        output_dir,
    )
    return saved_report


def summarize_report(report: Report) -> DataFrame:
    """Join the report's key metrics into one row per observed gender and job level pair."""
    join_keys = ["gender", "job_level"]
    headcounts_df = report["representation_by_level"].filter("observed > 0")
    status_counts_df = status_counts(report["equity_scores"], join_keys)
    return (
        headcounts_df.join(report["salary_distribution"], join_keys)
        .join(status_counts_df, join_keys, "left")
        .join(report["gender_pay_gap"].select("gender", "gap_percent"), "gender")
        .join(report["promotion_rate_by_gender"], "gender", "left")
        .selectExpr(
            *join_keys,
            "observed AS records",
            "expected AS expected_records",
            "mean_salary",
            "median_salary",
            "zeroifnull(underpaid) AS underpaid",
            "gap_percent AS gender_gap_percent",
            "promotion_rate",
        )
    )


def _build_level_sections(records: DataFrame) -> Report:
    distribution_df = materialize(pay_gaps.salary_distribution(records))
    return {
        "pay_gap_by_level": pay_gaps.pay_gap_by_level(distribution_df),
        "salary_distribution": distribution_df,
    }


def _build_aggregate_sections(records: DataFrame) -> Report:
    aggregates_df = build_report_aggregates(records)
    scores_df, representation_df = run_concurrently(
        records.sparkSession,
        [
            lambda: equity_scores(records, fit_on=aggregates_df),
            lambda: representation_by_level(aggregates_df),
        ],
    )
    sections = {
        "equity_scores": scores_df.select(
            *get_existing_columns(scores_df, SCORE_COLUMNS)
        ),
        "representation_by_level": representation_df,
        "promotion_rate_by_gender": promotion_rates(aggregates_df),
        "promotion_z_test": promotion_tests(records),
    }
    if "department" in records.columns:
        sections["pay_gap_by_department"] = pay_gaps.mean_pay_gap(
            aggregates_df, "department"
        )
    return sections
