"""Queries for manager changes, reporting chains and attrition by manager."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import hierarchy, managers
from rosterlens.sources.tables import read_table


def manager_changes_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each employee's manager changes in the last two years from the assignment history."""
    return managers.recent_manager_changes(
        read_table(spark, data_dir, "manager_history")
    )


def attrition_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition per manager, attributing each leaver to their manager at departure."""
    return managers.attrition_by_manager(*_read_employees_and_history(spark, data_dir))


def attrition_by_manager_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition by the number of manager changes in the last two years of employment."""
    return managers.attrition_by_manager_changes(
        *_read_employees_and_history(spark, data_dir)
    )


def approx_manager_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employee and manager counts across assignments, per year and overall."""
    return managers.estimate_churn(read_table(spark, data_dir, "manager_history"))


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root and depth of each employee's reporting chain, and detect cycles."""
    return hierarchy.reporting_chains(read_table(spark, data_dir, "employees"))


def org_attrition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and attrition across each manager's entire organisation."""
    return hierarchy.organisation_attrition(read_table(spark, data_dir, "employees"))


def _read_employees_and_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("employees", "manager_history")
    ]
