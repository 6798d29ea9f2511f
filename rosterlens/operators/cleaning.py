"""Clean a raw employee export: parse types, deduplicate rows and impute missing values."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import elapsed_days, days_to_years, utc_midnight
from rosterlens.functions.draws import hash_columns
from rosterlens.functions.names import verbatim
from rosterlens.functions.numbers import finite_or_null
from rosterlens.functions.parsing import PARSERS, empty_as_null
from rosterlens.operators.imputation import (
    fill_missing,
    count_imputable_values,
    compute_medians,
)
from rosterlens.operators.repeats import count_occurrences
from rosterlens.runtime.scratch import stage
from rosterlens.sources.schemas import (
    EMPLOYEE_EXPORT,
    EMPLOYEES,
    Schema,
    can_run_step,
    normalise_columns,
)
from rosterlens.vocabulary import REPORT_DATE

log = logging.getLogger(__name__)

# Target types for the export fields that arrive as strings.
FIELD_TYPES: Schema = {
    **{
        name: dtype
        for name, dtype in EMPLOYEES.items()
        if dtype != EMPLOYEE_EXPORT[name]
    },
    "tenure_years": "double",
}

# Columns imputed with a median, mapped to the grouping keys for that median.
MEDIAN_IMPUTATION_KEYS = {"salary": ("level",), "satisfaction_score": ()}


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned DataFrame, with counts of rows read, duplicates removed and salaries imputed."""

    rows: DataFrame
    rows_read: int
    rows_removed: int
    salaries_filled: int


def parse_fields(df: DataFrame, schema: Schema = FIELD_TYPES) -> DataFrame:
    """Parse columns to the types in ``schema``, skipping missing columns. Supports streaming.

    Unparseable values and empty strings become null. All other strings are left unchanged.
    """
    return df.select(
        *[
            _parse_field(verbatim(name), dtype, schema.get(name)).alias(name)
            for name, dtype in df.dtypes
        ]
    )


def clean_export(
    raw_df: DataFrame, report_date: date = REPORT_DATE, unused: Collection[str] = ()
) -> CleaningResult:
    """Normalise column names, deduplicate, parse types and impute salary and satisfaction.

    Only exact duplicates are dropped, so differing records for the same employee are kept. If
    ``tenure_years`` is absent, it is derived as of ``report_date``. Steps with missing input
    columns are skipped. Parsed rows are staged so that downstream statistics do not repeat the
    parse and shuffle. Columns in ``unused`` still count when detecting duplicates, but are not
    parsed, shuffled or returned.
    """
    staged = stage(
        _parse_and_deduplicate(normalise_columns(raw_df), unused),
        rows_read=F.sum("_copies"),
    )
    df, rows_read = staged.rows.drop("_copies"), staged.metrics["rows_read"] or 0

    impute_keys = {
        name: keys
        for name, keys in MEDIAN_IMPUTATION_KEYS.items()
        if can_run_step(f"filling {name}", df, name, *keys)
    }
    medians = compute_medians(df, impute_keys)
    salaries_filled = (
        count_imputable_values(medians["salary"]) if "salary" in impute_keys else 0
    )
    df = fill_missing(df, impute_keys, measured=medians).drop(
        *[f"{name}_filled" for name in impute_keys]
    )

    if "tenure_years" not in df.columns and can_run_step(
        "tenure_years", df, "hire_date"
    ):
        tenure_days = elapsed_days("hire_date", utc_midnight(report_date))
        df = df.withColumn("tenure_years", days_to_years(tenure_days))

    rows_removed = rows_read - staged.row_count
    log.info(
        "Read %d rows, removed %d, filled %d salaries",
        rows_read,
        rows_removed,
        salaries_filled,
    )
    return CleaningResult(df, rows_read, rows_removed, salaries_filled)


def _parse_and_deduplicate(raw_df: DataFrame, unused: Collection[str]) -> DataFrame:
    """Parse fields, then deduplicate. Parsing first narrows the rows and reduces shuffle size.

    A hash of the raw row prevents merging rows that differ only in discarded data.
    """
    hashed_df = raw_df.withColumn("_fingerprint", hash_columns(raw_df.columns))
    parsed_df = parse_fields(hashed_df.drop(*unused))
    return count_occurrences(parsed_df, "_copies").drop("_fingerprint")


def _parse_field(column: Column, source_type: str, target_type: str | None) -> Column:
    if target_type is None:
        return empty_as_null(column) if source_type == "string" else column
    if source_type == target_type:
        return finite_or_null(column) if source_type == "double" else column
    return PARSERS[target_type](
        column if source_type == "string" else column.cast("string")
    )
