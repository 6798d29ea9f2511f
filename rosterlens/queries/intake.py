"""Ingestion queries: format conversion, type parsing, validation, deduplication and upserts."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators.cleaning import clean_export, parse_fields
from rosterlens.operators.repeats import count_occurrences
from rosterlens.operators.validation import allowed_labels
from rosterlens.plans.intake import (
    create_employee_table,
    upsert_export,
    validate_export,
)
from rosterlens.runtime.filesystem import join_path
from rosterlens.runtime.scratch import create_scratch_dir
from rosterlens.sources.schemas import EMPLOYEE_EXPORT, normalise_columns
from rosterlens.sources.tables import read_csv, read_table, write_csv


def employee_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV with a header and read it back. The round trip is lossless."""
    csv_dir = join_path(create_scratch_dir(spark, "csv").path, "export")
    write_csv(read_table(spark, data_dir, "employee_export"), csv_dir)
    return read_csv(spark, csv_dir, EMPLOYEE_EXPORT)


def parse_export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's date, numeric and boolean fields. Unparseable values become null."""
    return parse_fields(
        normalise_columns(read_table(spark, data_dir, "employee_export"))
    )


def validate_employee_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into accepted and quarantined rows, and return all validation errors."""
    export_df = normalise_columns(read_table(spark, data_dir, "employee_export"))
    labels = allowed_labels(read_table(spark, data_dir, "category_lists"))
    return validate_export(
        export_df, labels, create_scratch_dir(spark, "screening").path
    ).problems


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the manager assignment history and count the occurrences of each row."""
    return count_occurrences(read_table(spark, data_dir, "manager_history"))


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse the export, imputing missing salary and satisfaction with medians."""
    return clean_export(read_table(spark, data_dir, "employee_export")).rows


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into a scratch copy of the employee table and return the result."""
    table_path = create_scratch_dir(spark, "employees").path
    table = create_employee_table(read_table(spark, data_dir, "employees"), table_path)
    return upsert_export(
        table, normalise_columns(read_table(spark, data_dir, "employee_export"))
    )
