"""Input table schemas and helpers for validating and normalising columns."""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from rosterlens.functions.names import quoted

log = logging.getLogger(__name__)

Schema = Mapping[str, str]

# The raw feed: one row per version of an employee record, with most fields as unparsed strings.
EMPLOYEE_EXPORT: Schema = {
    "employee_id": "bigint",
    "level": "string",
    "department": "string",
    "gender": "string",
    "hire_date": "string",
    "is_active": "string",
    "term_date": "string",
    "salary": "string",
    "rating_1": "string",
    "rating_2": "string",
    "rating_3": "string",
    "last_promotion_date": "string",
    "manager_id": "bigint",
    "manager_changes": "string",
    "satisfaction_score": "string",
    "last_survey_date": "string",
    "notes": "string",
    "exported_at": "timestamp",
}
EXPORT_KEY = ("employee_id", "exported_at")

# The typed master table: one row per current or former employee.
EMPLOYEES: Schema = {
    "employee_id": "bigint",
    "level": "string",
    "department": "string",
    "gender": "string",
    "hire_date": "timestamp",
    "is_active": "boolean",
    "term_date": "timestamp",
    "salary": "double",
    "rating_1": "double",
    "rating_2": "double",
    "rating_3": "double",
    "last_promotion_date": "timestamp",
    "manager_id": "bigint",
    "manager_changes": "double",
    "satisfaction_score": "double",
    "last_survey_date": "timestamp",
}

# One row per employee, from their latest talent review.
TALENT_PROFILES: Schema = {
    "employee_id": "bigint",
    "department": "string",
    "job_level": "string",
    "salary": "double",
    "performance_rating_1": "double",
    "performance_rating_2": "double",
    "performance_rating_3": "double",
    "months_since_last_promotion": "double",
    "num_manager_changes_2yr": "double",
    "satisfaction_score": "double",
    "tenure_months": "double",
}

# One row per employment contract on the payroll.
PAY_RECORDS: Schema = {
    "record_id": "bigint",
    "employee_id": "bigint",
    "entity_id": "bigint",
    "gender": "string",
    "job_level": "string",
    "department": "string",
    "salary": "double",
    "promoted": "boolean",
    "years_since_promotion": "double",
}

# One row per employee at the start of an observation period, labelled by whether they left during it.
ATTRITION_CASES: Schema = {
    "employee_id": "bigint",
    "department": "string",
    "level": "string",
    "gender": "string",
    "age": "double",
    "years_at_company": "double",
    "salary": "double",
    "employee_satisfaction": "double",
    "last_performance_rating": "double",
    "promotions_last_5_years": "double",
    "years_since_last_promotion": "double",
    "work_accidents": "double",
    "training_hours": "double",
    "manager_changes": "double",
    "attrition": "int",
}

# One row each time an employee is assigned a manager.
MANAGER_HISTORY: Schema = {
    "employee_id": "bigint",
    "manager_id": "bigint",
    "change_date": "timestamp",
    "recorded_at": "timestamp",
}

# One row per prediction from a retention tool, with the actual outcome if known.
SCORE_LOG: Schema = {
    "score_id": "bigint",
    "employee_id": "bigint",
    "tool": "string",
    "scored_at": "timestamp",
    "probability": "double",
    "attrition": "int",
}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    if missing := _get_missing_columns(df, names):
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")


def can_run_step(step: str, df: DataFrame, *names: str) -> bool:
    """Return whether an optional step's columns exist. If not, warn that the step is skipped."""
    if missing := _get_missing_columns(df, names):
        log.warning("Skipping %s: the input has no %s", step, ", ".join(missing))
    return not missing


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in ``df``, in the order given."""
    return [name for name in names if name in df.columns]


def normalise_column_names(names: Iterable[str]) -> list[str]:
    """Trim and lowercase names and replace spaces with underscores, raising on duplicates."""
    normalised = [name.strip().lower().replace(" ", "_") for name in names]
    if duplicates := [name for name, count in Counter(normalised).items() if count > 1]:
        raise ValueError(f"Several columns are named {', '.join(duplicates)}")
    return normalised


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename columns using ``normalise_column_names``: ' Hire Date' becomes ``hire_date``."""
    names = normalise_column_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def schema_to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def _get_missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [name for name in names if name not in df.columns]
