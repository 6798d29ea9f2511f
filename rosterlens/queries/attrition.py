"""Queries for the descriptive attrition report and the fairness tests."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import descriptive, turnover
from rosterlens.operators.attrition import (
    attrition_counts,
    attrition_cube,
    rank_attrition_rates,
)
from rosterlens.operators.contingency import crosstab
from rosterlens.operators.fairness import (
    PROTECTED_DIMENSIONS,
    bias_ratios,
    independence_tests,
)
from rosterlens.operators.preparation import add_tenure_band
from rosterlens.plans.reports import ANALYTICS_LAYOUT, build_analytics_summary
from rosterlens.runtime.filesystem import join_path
from rosterlens.runtime.scratch import create_scratch_dir
from rosterlens.sources.documents import read_metrics, write_document
from rosterlens.sources.tables import read_table
from rosterlens.vocabulary import LEVELS


def workforce_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, attrition rate, and mean satisfaction, tenure and salary."""
    return descriptive.compute_overview(read_table(spark, data_dir, "attrition_cases"))


def attrition_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition by department, level, gender and tenure band, each ranked by rate."""
    return rank_attrition_rates(
        attrition_counts(_read_cases_with_tenure_band(spark, data_dir))
    )


def attrition_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attrition cube over department, level and gender, including all subtotals."""
    cases = read_table(spark, data_dir, "attrition_cases")
    return attrition_cube(cases, ["department", "level", "gender"])


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly hires, leavers, headcount and turnover rate per department."""
    return turnover.monthly_turnover(
        read_table(spark, data_dir, "employees"), "department"
    )


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of employees retained beyond each month of tenure, per level."""
    return turnover.retention_curve(read_table(spark, data_dir, "employees"), "level")


def salary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary mean, exact median, standard deviation and range, overall and by department."""
    return descriptive.salary_statistics(read_table(spark, data_dir, "attrition_cases"))


def performance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and a four-bucket histogram of the latest performance ratings."""
    return descriptive.rating_distribution(
        read_table(spark, data_dir, "attrition_cases")
    )


def analytics_summary_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the descriptive report as a JSON document and return the metrics read back from it."""
    path = join_path(create_scratch_dir(spark, "report").path, "analytics_summary.json")
    write_document(
        spark,
        build_analytics_summary(_read_cases_with_tenure_band(spark, data_dir)),
        path,
    )
    return read_metrics(spark, path, ANALYTICS_LAYOUT)


def attrition_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether attrition is independent of department, level, gender and tenure band."""
    cases = _read_cases_with_tenure_band(spark, data_dir)
    return independence_tests(attrition_counts(cases), cases.columns)


def attrition_bias_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four-fifths rule to attrition rates by gender, department and level."""
    cases = read_table(spark, data_dir, "attrition_cases")
    return bias_ratios(attrition_counts(cases, PROTECTED_DIMENSIONS))


def gender_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount per gender, with one column per job level."""
    return crosstab(
        read_table(spark, data_dir, "attrition_cases"), "gender", "level", LEVELS
    )


def _read_cases_with_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_tenure_band(
        read_table(spark, data_dir, "attrition_cases"), "years_at_company"
    )
