"""Validate the fields of raw export rows against their types and allowed values."""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    expr,
    inline,
    size,
    when,
)

from rosterlens.functions.names import verbatim
from rosterlens.functions.parsing import PARSERS, is_blank
from rosterlens.operators.cleaning import FIELD_TYPES
from rosterlens.sources.declared import UNREADABLE
from rosterlens.sources.schemas import EXPORT_KEY, get_existing_columns, require_columns

AllowedLabels = Mapping[str, Collection[str]]

ACCEPTED, QUARANTINE = "accepted", "quarantine"

CATEGORY_FIELDS = ("level", "department", "gender")
MANDATORY_FIELDS = (*CATEGORY_FIELDS, "hire_date", "is_active", "salary")

# Inclusive (min, max) bounds for numeric fields.
VALID_RANGES = {
    "rating_1": (1, 5),
    "rating_2": (1, 5),
    "rating_3": (1, 5),
    "satisfaction_score": (1, 10),
    "salary": (0, math.inf),
    "manager_changes": (0, math.inf),
}


def allowed_labels(categories_df: DataFrame) -> AllowedLabels:
    """Collect the allowed labels per field from a config table of ``field_name`` and ``label``."""
    labels = defaultdict(set)
    for field, label in categories_df.select("field_name", "label").collect():
        labels[field].add(label)
    return dict(labels)


def add_validation_status(export: DataFrame, labels: AllowedLabels) -> DataFrame:
    """Add ``verdict``: 'accepted' for rows with no validation errors, otherwise 'quarantine'."""
    error_cols = [f"_{field}_problem" for field in _get_fields_to_validate(export)]
    is_valid = coalesce(*error_cols).isNull()
    if UNREADABLE in export.columns:
        is_valid &= size(UNREADABLE) == 0
    status = when(is_valid, ACCEPTED).otherwise(QUARANTINE)
    validated_df = _with_validation_errors(export, labels)
    return validated_df.select(*map(verbatim, export.columns), status.alias("verdict"))


def list_validation_errors(export: DataFrame, labels: AllowedLabels) -> DataFrame:
    """Return one row per invalid field in each input row, including the field's raw value.

    A field has at most one error: ``missing``, ``unparseable``, ``unknown_label`` or
    ``out_of_range``. A CSV line with the wrong field count is reported as ``malformed`` under the
    field name 'line'.
    """
    error_structs = [
        f"named_struct('field_name', '{field}', 'problem', _{field}_problem,"
        f" 'raw_value', string({field}))"
        for field in _get_fields_to_validate(export)
    ]
    error_array = concat(
        array(*map(expr, error_structs)), *get_existing_columns(export, [UNREADABLE])
    )
    exploded_df = _with_validation_errors(export, labels).select(
        *EXPORT_KEY, inline(error_array)
    )
    return exploded_df.filter("problem IS NOT NULL")


def _get_fields_to_validate(export: DataFrame) -> list[str]:
    require_columns(export, (*EXPORT_KEY, *MANDATORY_FIELDS))
    return get_existing_columns(export, (*EXPORT_KEY, *CATEGORY_FIELDS, *FIELD_TYPES))


def _with_validation_errors(export: DataFrame, labels: AllowedLabels) -> DataFrame:
    """Add an error column per field. Parsing is a separate step so checks can reuse its result."""
    parsed_cols = {
        f"_{field}_value": PARSERS[FIELD_TYPES[field]](col(field).cast("string"))
        for field in get_existing_columns(export, FIELD_TYPES)
    }
    error_cols = {f"_{key}_problem": _is_key_missing(export, key) for key in EXPORT_KEY}
    for field in get_existing_columns(export, (*CATEGORY_FIELDS, *FIELD_TYPES)):
        error_cols[f"_{field}_problem"] = _field_error(field, labels)
    return export.withColumns(parsed_cols).withColumns(error_cols)


def _is_key_missing(export: DataFrame, key: str) -> Column:
    """Flag a null key as 'missing', unless the reader already reported it as unreadable."""
    is_missing = col(key).isNull()
    if UNREADABLE in export.columns:
        is_missing &= ~array_contains(col(UNREADABLE)["field_name"], key)
    return when(is_missing, "missing")


def _field_error(field: str, labels: AllowedLabels) -> Column:
    raw_value = col(field).cast("string")
    parsed_value = col(f"_{field}_value")
    error = when(is_blank(raw_value), "missing" if field in MANDATORY_FIELDS else None)
    if field in CATEGORY_FIELDS:
        return error.when(
            ~raw_value.isin(sorted(labels.get(field, ()))), "unknown_label"
        )
    error = error.when(parsed_value.isNull(), "unparseable")
    if field in VALID_RANGES:
        error = error.when(~parsed_value.between(*VALID_RANGES[field]), "out_of_range")
    return error
