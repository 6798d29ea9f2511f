"""Cast input columns to their declared types, preserving raw values that fail to parse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    raise_error,
    size,
    struct,
    to_json,
    when,
)

from rosterlens.functions.names import verbatim
from rosterlens.functions.parsing import is_blank, parse_instant
from rosterlens.sources.schemas import Schema

# Corrupt record column: the raw text of a CSV line with too few or too many fields.
MALFORMED_LINE = "_malformed_line"
# Parse error column: an array of structs with ``field_name``, ``problem`` and ``raw_value``.
UNREADABLE = "unreadable"


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns to their declared types, leaving those declared as strings unchanged.

    If a value or line could fail to parse, add an ``unreadable`` column to preserve its raw text.
    """
    casts, error_arrays = {}, []
    if MALFORMED_LINE in df.columns:
        error_arrays.append(
            _build_parse_error("line", "malformed", col(MALFORMED_LINE), lit(True))
        )
    for name, source_type in df.dtypes:
        if (target_type := schema.get(name, "string")) not in ("string", source_type):
            raw = verbatim(name)
            is_timestamp_string = (source_type, target_type) == ("string", "timestamp")
            casts[name] = (
                parse_instant(raw) if is_timestamp_string else raw.try_cast(target_type)
            )
            error_arrays.append(
                _build_parse_error(
                    name, "unparseable", raw.cast("string"), casts[name].isNull()
                )
            )
    if not error_arrays:
        return df
    parse_errors = concat(*error_arrays)
    return df.withColumns({**casts, UNREADABLE: parse_errors}).drop(MALFORMED_LINE)


def require_parseable(df: DataFrame) -> DataFrame:
    """Add a lazy check to ``cast_to_schema`` output that fails the job on the first parse error."""
    if UNREADABLE not in df.columns:
        return df
    error_message = concat(lit("Unreadable input: "), to_json(struct("*")))
    is_parseable = when(size(UNREADABLE) == 0, True).otherwise(
        raise_error(error_message)
    )
    return df.filter(is_parseable).drop(UNREADABLE)


def _build_parse_error(
    field_name: str, error_type: str, raw: Column, parse_failed: Column
) -> Column:
    fields = {
        "field_name": lit(field_name),
        "problem": lit(error_type),
        "raw_value": raw,
    }
    error = struct(*[value.alias(name) for name, value in fields.items()])
    return when(~is_blank(raw) & parse_failed, array(error)).otherwise(array())
