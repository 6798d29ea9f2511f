"""Pay equity, representation and promotion queries over payroll records."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.config import Config, load_config
from rosterlens.operators import (
    expected_pay,
    insights,
    pay_gaps,
    promotion,
    raises,
    representation,
)
from rosterlens.operators.quantiles import describe
from rosterlens.plans import audit
from rosterlens.plans.pay_equity import (
    SCORE_COLUMNS,
    build_report,
    summarize_report,
    write_report,
)
from rosterlens.runtime.filesystem import join_path
from rosterlens.runtime.scratch import create_scratch_dir
from rosterlens.sources.tables import read_table, write_table

_PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
_AUDIT_DIMENSIONS = ("gender", "department", "job_level", "tenure_band")


def pay_equity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full pay-equity report and return a summary by gender and job level."""
    report = build_report(_read_pay_records(spark, data_dir))
    return summarize_report(
        write_report(report, create_scratch_dir(spark, "pay-equity").path)
    )


def pay_equity_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay-equity findings that cross their thresholds, each with a description."""
    return insights.pay_equity_insights(_read_pay_records(spark, data_dir))


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gender's salary statistics and its gap to the highest-paid gender."""
    return pay_gaps.gender_pay_gap(_read_pay_records(spark, data_dir))


def pay_gap_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean and median pay across genders at each job level."""
    return pay_gaps.pay_gap_by_level(
        pay_gaps.salary_distribution(_read_pay_records(spark, data_dir))
    )


def pay_gap_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean pay across genders in each department."""
    return pay_gaps.mean_pay_gap(_read_pay_records(spark, data_dir), "department")


def pay_gap_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median gender pay gap for each employing entity."""
    return pay_gaps.pay_gap_by_entity(_read_pay_records(spark, data_dir))


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics by gender and job level."""
    return pay_gaps.salary_distribution(_read_pay_records(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five salary percentiles per department and job level in a single pass."""
    group_keys = ["department", "job_level"]
    estimates = describe(
        _read_pay_records(spark, data_dir),
        "salary",
        group_keys,
        _PERCENTILES,
        exact=False,
    )
    return estimates.filter("count > 0").selectExpr(
        *group_keys, "count AS salary_count", *_PERCENTILES
    )


def equity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record against the expected pay for its job level and department."""
    return expected_pay.equity_scores(_read_pay_records(spark, data_dir)).select(
        *SCORE_COLUMNS
    )


def equity_scores_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record by job level only, so a low-paying department cannot mask underpayment."""
    records = _read_pay_records(spark, data_dir).drop("department")
    return expected_pay.equity_scores(records).select(*SCORE_COLUMNS)


def equity_scores_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record against an expected-pay model fitted for its employing entity."""
    scores = expected_pay.equity_scores(
        _read_pay_records(spark, data_dir), per=["entity_id"]
    )
    return scores.select("record_id", "entity_id", "equity_score", "status")


def equity_status_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count underpaid, fair and overpaid records by gender, adjusted for level and department."""
    scores = expected_pay.equity_scores(_read_pay_records(spark, data_dir))
    return expected_pay.status_counts(scores, ["gender"])


def adjusted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pay gap between women and men, and the portion unexplained by job factors."""
    return expected_pay.adjusted_pay_gap(_read_pay_records(spark, data_dir))


def pay_remediation_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual cost of correcting underpayment, by department and gender."""
    scores = expected_pay.equity_scores(_read_pay_records(spark, data_dir))
    return expected_pay.remediation_cost(scores, ["department", "gender"])


def representation_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected headcounts by gender and job level, and whether they differ."""
    return representation.representation_by_level(_read_pay_records(spark, data_dir))


def promotion_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promotion rate for each gender."""
    return promotion.promotion_rates(_read_pay_records(spark, data_dir))


def promotion_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether promotion rates differ between men and women."""
    return promotion.promotion_tests(_read_pay_records(spark, data_dir))


def outcome_fairness_audit(
    spark: SparkSession, data_dir: str, config: Config | str | None = None
) -> DataFrame:
    """Audit promotion fairness by gender, department, level and tenure, and write a JSON report."""
    employees = read_table(spark, data_dir, "employees")
    config = load_config(spark, config)
    records = audit.with_tenure_band(
        _read_pay_records(spark, data_dir), employees, config
    )
    path = join_path(create_scratch_dir(spark, "audit").path, "promotion_audit.json")
    return audit.audit_outcome(records, "promoted", _AUDIT_DIMENSIONS, path)


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each employee's effective-dated salary history from the master table and the export."""
    periods = raises.salary_periods(*_read_master_and_export(spark, data_dir))
    return write_table(periods, create_scratch_dir(spark, "salary-history").path)


def pay_raises_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raises by gender as of the latest export, overall and per job level."""
    return raises.raises_by_gender(*_read_master_and_export(spark, data_dir))


def _read_master_and_export(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("employees", "employee_export")
    ]


def _read_pay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pay_records")
