"""Streaming queries that process their entire source table and then return their output."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.runtime.scratch import create_scratch_dir
from rosterlens.sources.tables import table_path
from rosterlens.streaming import employees, monitors, scoring
from rosterlens.streaming.feed import StreamConfig


def stream_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming records into typed rows, deduplicated by employee and version."""
    return employees.start_clean_export(
        _create_feed(spark, data_dir, "employee_export")
    ).finish()


def stream_attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attrition per department from the latest version received for each employee."""
    stream_config = _create_feed(spark, data_dir, "employee_export")
    return employees.start_attrition_by_department(stream_config).finish()


def stream_manager_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each employee's recent manager changes as assignments arrive."""
    return employees.start_manager_changes(
        _create_feed(spark, data_dir, "manager_history")
    ).finish()


def stream_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gender pay gap per job level as payroll records arrive."""
    return monitors.start_pay_gap(_create_feed(spark, data_dir, "pay_records")).finish()


def stream_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each tool's monthly prediction quality metrics as scores arrive."""
    return monitors.start_monthly_metrics(
        _create_feed(spark, data_dir, "score_log")
    ).finish()


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming profile scored as high risk against stored baselines."""
    return scoring.start_high_risk_alerts(
        _create_feed(spark, data_dir, "talent_profiles")
    ).finish()


def stream_attrition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict attrition probability for each incoming record with a saved, pretrained classifier."""
    return scoring.start_attrition_scores(
        _create_feed(spark, data_dir, "attrition_cases")
    ).finish()


def _create_feed(spark: SparkSession, data_dir: str, table: str) -> StreamConfig:
    return StreamConfig(
        spark, table_path(data_dir, table), create_scratch_dir(spark, "stream").path
    )
