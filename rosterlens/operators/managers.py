"""Manager change and attrition metrics derived from the manager assignment history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    year,
)

from rosterlens.functions.dates import add_days, as_date, utc_midnight, to_utc_date
from rosterlens.functions.numbers import flag
from rosterlens.operators.attrition import LABELLED_PREDICATE, attrition_by
from rosterlens.operators.preparation import add_attrition, end_of_service
from rosterlens.runtime.joins import join_skewed
from rosterlens.vocabulary import REPORT_DATE

# Lookback windows for manager changes: months before the report date, days before the end of service.
RECENT_MONTHS = 24
RECENT_DAYS = 730

# HyperLogLog sketches with 2^14 registers have a 0.8% standard error and are exact for small counts.
_SKETCH_BITS = 14


def recent_assignments(
    history: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return assignments with a non-null manager from two years before the report date onward.

    Future-dated assignments are included.
    """
    window_start = utc_midnight(add_months(as_date(report_date), -RECENT_MONTHS))
    return history.filter("manager_id IS NOT NULL").filter(
        col("change_date") >= window_start
    )


def manager_change_columns(manager_count: Column) -> list[Column]:
    """Derive ``manager_changes_2yr`` and its flag from the number of distinct recent managers."""
    changes = manager_count - 1
    return [
        changes.alias("manager_changes_2yr"),
        flag(changes > 0).alias("manager_change_flag"),
    ]


def recent_manager_changes(
    history: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count distinct recent managers per employee. Returning to an earlier one is not a new change."""
    return (
        recent_assignments(history, report_date)
        .groupBy("employee_id")
        .agg(count_distinct("manager_id").alias("managers"))
        .select("*", *manager_change_columns(col("managers")))
    )


def attrition_by_manager(
    employees: DataFrame, history: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute attrition per manager, attributing employees to their manager at the end of service.

    Ties on ``change_date`` are broken by ``recorded_at``, then by ``manager_id``.
    ``ever_assigned`` counts the distinct employees assigned to the manager at any time.
    """
    assignments = history.filter("manager_id IS NOT NULL")
    service_periods = _get_service_periods(employees, report_date)
    latest = F.max(struct("change_date", "recorded_at", "manager_id", "attrition"))
    latest_assignments = (
        join_skewed(assignments, service_periods, ["employee_id"])
        .filter("change_date <= ended_at")
        .groupBy("employee_id")
        .agg(latest.alias("latest"))
        .select("latest.*")
    )
    ever_assigned = count_distinct("employee_id").alias("ever_assigned")
    employee_counts = assignments.groupBy("manager_id").agg(ever_assigned)
    return attrition_by(latest_assignments, "manager_id").join(
        employee_counts, "manager_id"
    )


def attrition_by_manager_changes(
    employees: DataFrame, history: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute attrition by the number of manager changes in the two years up to the end of service."""
    service_periods = _get_service_periods(employees, report_date)
    assignments = history.select("employee_id", "manager_id", "change_date").dropna()
    change_counts = (
        join_skewed(assignments, service_periods, ["employee_id"])
        .filter(
            col("change_date").between(
                add_days("ended_at", -RECENT_DAYS), col("ended_at")
            )
        )
        .groupBy("employee_id")
        .agg((count_distinct("manager_id") - 1).alias("manager_changes"))
    )
    joined = service_periods.join(change_counts, "employee_id", "left").fillna(
        {"manager_changes": 0}
    )
    return attrition_by(joined, "manager_changes")


def estimate_churn(history: DataFrame) -> DataFrame:
    """Count assignments and estimate distinct employees and managers, per UTC year and overall.

    HyperLogLog sketches are built once per year, then merged for the overall estimates.
    """
    yearly_sketches = (
        history.dropna(subset=["manager_id", "change_date"])
        .groupBy(year(to_utc_date("change_date")).alias("year"))
        .agg(
            count("*").alias("assignments"),
            hll_sketch_agg("employee_id", _SKETCH_BITS).alias("employees"),
            hll_sketch_agg("manager_id", _SKETCH_BITS).alias("managers"),
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("employees", "managers")
    ]
    periods = yearly_sketches.withColumn(
        "period", expr("explode(array(string(year), 'all'))")
    )
    return periods.groupBy("period").agg(
        F.sum("assignments").alias("assignments"), *estimates
    )


def _get_service_periods(employees: DataFrame, report_date: date) -> DataFrame:
    """Return the attrition label and end of observed service for employees with a known status."""
    ended_at = end_of_service(employees, report_date).alias("ended_at")
    return (
        add_attrition(employees)
        .filter(LABELLED_PREDICATE)
        .select("employee_id", "attrition", ended_at)
    )
