"""Export ingestion: quarantine invalid rows and upsert records into the employee table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlens.config import Config, load_job_config
from rosterlens.functions.numbers import finite_or_null
from rosterlens.operators.cleaning import parse_fields
from rosterlens.operators.repeats import filter_newer_versions, get_latest_per_key
from rosterlens.operators.validation import (
    ACCEPTED,
    QUARANTINE,
    AllowedLabels,
    add_validation_status,
    list_validation_errors,
)
from rosterlens.runtime.filesystem import join_path
from rosterlens.sources.schemas import (
    EMPLOYEE_EXPORT,
    EMPLOYEES,
    EXPORT_KEY,
    require_columns,
)
from rosterlens.sources.stored_table import VersionedTable
from rosterlens.sources.tables import read_input, require_no_path_overlap, write_table

log = logging.getLogger(__name__)

# Output subdirectories of the validation job.
VALIDATED_DIR = "screened"
ERRORS_DIR = "problems"


class ValidationResult(NamedTuple):
    """The accepted rows, the quarantined rows and the validation errors."""

    accepted: DataFrame
    quarantine: DataFrame
    problems: DataFrame


def run_validation(
    spark: SparkSession,
    input_path: str | None = None,
    output_dir: str | None = None,
    config: Config | str | None = None,
) -> ValidationResult:
    """Validate an export against the configured labels and write the rows and their errors."""
    config = load_job_config(spark, config, input_path, output_dir)
    validated_dir, errors_dir = (
        join_path(config.output.output_dir, name)
        for name in (VALIDATED_DIR, ERRORS_DIR)
    )
    require_no_path_overlap(spark, config.data.input_path, validated_dir, errors_dir)
    labels = {
        "department": config.departments,
        "level": config.levels,
        "gender": config.genders,
    }
    path = config.data.input_path
    line_breaks = config.data.line_breaks
    export_df = read_input(
        spark, path, EMPLOYEE_EXPORT, line_breaks, keep_unreadable=True
    )
    result = validate_export(export_df, labels, validated_dir)
    result = result._replace(problems=write_table(result.problems, errors_dir))
    log.info(
        "Accepted %d rows; quarantined %d for %d problems",
        *(df.count() for df in result)
    )
    return result


def validate_export(
    export_df: DataFrame, labels: AllowedLabels, output_dir: str
) -> ValidationResult:
    """Write each distinct row, unchanged, to ``verdict=accepted`` or ``verdict=quarantine``.

    A single job writes both partitions, so the export is read, shuffled and validated once, and
    both always come from the same run. Errors are listed only for quarantined rows. Input that the
    reader marked ``unreadable`` also counts as an error and is kept on its row as raw text. Rows
    are deduplicated before validation to avoid shuffling the ``verdict`` column.
    """
    validated_df = write_table(
        add_validation_status(export_df.distinct(), labels),
        output_dir,
        split_by="verdict",
    )
    accepted_df, quarantine_df = (
        validated_df.filter(col("verdict") == status).drop("verdict")
        for status in (ACCEPTED, QUARANTINE)
    )
    return ValidationResult(
        accepted_df, quarantine_df, list_validation_errors(quarantine_df, labels)
    )


def run_merge(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    master_path: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Upsert an export into the employee table, which the first run creates from master data."""
    export_df = read_input(spark, input_path, EMPLOYEE_EXPORT, line_breaks)
    if master_path:
        create_employee_table(
            read_input(spark, master_path, EMPLOYEES, line_breaks), table_path
        )
    merged_df = upsert_export(employee_table(spark, table_path), export_df)
    log.info("Merged %s into %s", input_path, table_path)
    return merged_df


def employee_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table at ``path`` that holds the latest record for each employee."""
    return VersionedTable(spark, path, ["employee_id"])


def create_employee_table(employees: DataFrame, path: str) -> VersionedTable:
    """Create the employee table from typed master data, unless it already exists.

    Master records get a null ``exported_at``, so they count as older than any export.
    """
    table = employee_table(employees.sparkSession, path)
    finite_columns = {
        name: finite_or_null(name)
        for name, dtype in employees.dtypes
        if dtype == "double"
    }
    null_timestamp = lit(None).cast("timestamp")
    table.replace(
        employees.withColumns({**finite_columns, "exported_at": null_timestamp}),
        version=0,
    )
    return table


def upsert_export(table: VersionedTable, export_df: DataFrame) -> DataFrame:
    """Upsert newer employee records and new hires from the export, and return the updated table.

    The record with the latest ``exported_at`` on either side is kept, so merges are idempotent and
    order-independent. A small export writes only the changed rows; one with at least half as many
    rows as the table writes a new snapshot. Either write becomes visible only once it is complete.
    """
    columns = table.read().columns
    require_columns(export_df, columns)
    incoming_df = parse_fields(export_df.select(*columns))
    if 2 * export_df.count() >= table.snapshot_size():
        combined_df = table.read().unionByName(incoming_df)
        table.replace(
            get_latest_per_key(combined_df, table.key, "exported_at"),
            table.next_version(),
        )
    else:
        current_versions_df = table.read(among=export_df).select(*EXPORT_KEY)
        changes_df = filter_newer_versions(
            incoming_df, current_versions_df, table.key, "exported_at"
        )
        table.upsert(changes_df, table.next_version())
    return table.read()
