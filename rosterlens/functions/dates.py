"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from rosterlens.functions.numbers import ColumnOrName, round_scaled

MICROS_PER_DAY = 86_400_000_000
DAYS_PER_YEAR = 365.25
# 30.44 days per month, scaled to an integer so that 761 days is exactly 25 months.
DAYS_PER_100_MONTHS = 3044


def utc_midnight(day: date | Column) -> Column:
    """Return the timestamp of the start of ``day`` in UTC."""
    return timestamp_micros(unix_date(as_date(day)) * MICROS_PER_DAY)


def as_date(day: date | Column) -> Column:
    return expr(f"DATE '{day:%Y-%m-%d}'") if isinstance(day, date) else day


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(_micros_to_days(unix_micros(timestamp)).cast("int"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds only if nonzero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def add_days(timestamp: ColumnOrName, days: Column | int) -> Column:
    """Add a number of 24-hour days to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + days * MICROS_PER_DAY)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the 24-hour days from ``start`` to ``end``, rounding toward negative infinity."""
    return _micros_to_days(unix_micros(end) - unix_micros(start))


def days_to_years(days: Column) -> Column:
    """Convert days to years, rounded to 2 decimal places."""
    return round_scaled(days / DAYS_PER_YEAR, 2)


def in_months(days: Column) -> Column:
    """Convert days to average-length months, rounded down."""
    return floor(days * 100 / DAYS_PER_100_MONTHS).cast("int")


def _micros_to_days(micros: Column) -> Column:
    return (micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY
