"""Strict parsers for the string fields of an export. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    timestamp_seconds,
    trim,
    unix_date,
    when,
)

from rosterlens.functions.numbers import ColumnOrName, finite_or_null

# Spark's casts alone are too permissive: they parse '44197' as a year and '5d' as a number.
_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})? *\z"
_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Accepted boolean strings, in lowercase.
_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")

_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd[ HH:mm:ss]`` as UTC, regardless of the session time zone."""
    midnight_seconds = (
        unix_date(text.try_cast("date")).cast("bigint") * _SECONDS_PER_DAY
    )
    since_epoch = text.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    seconds = when(text.contains(":"), since_epoch.cast("bigint")).otherwise(
        midnight_seconds
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), timestamp_seconds(seconds))


def parse_instant(text: Column) -> Column:
    """Parse like ``parse_timestamp``, but also accept fractional seconds and a UTC offset."""
    text = trim(text)
    has_zone = regexp_extract(text, _INSTANT_PATTERN, 1) != ""
    suffix = when(length(text) == len("yyyy-MM-dd"), " 00:00:00Z").when(~has_zone, "Z")
    return when(
        text.rlike(_INSTANT_PATTERN), concat_ws("", text, suffix).try_cast("timestamp")
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point and exponent.

    Most ratings and counts are a single digit, so a fast path skips the expensive regex for them.
    """
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    number = when(is_digit, F.ascii(text) - float(ord("0")))
    return finite_or_null(
        number.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    )


def parse_flag(text: Column) -> Column:
    """Parse common boolean strings, ignoring case."""
    normalized = lower(trim(text))
    return when(normalized.isin(*_TRUE_VALUES), True).when(
        normalized.isin(*_FALSE_VALUES), False
    )


PARSERS = {"timestamp": parse_timestamp, "double": parse_number, "boolean": parse_flag}


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""
