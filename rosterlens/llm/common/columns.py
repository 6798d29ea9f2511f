"""Column expressions over whole texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    ceil,
    coalesce,
    explode,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
)

from rosterlens.functions.names import verbatim

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def sanitize_text(name: str = "text") -> Column:
    """The column as valid UTF-8, with null as the empty text."""
    return make_valid_utf8(coalesce(verbatim(name).cast("string"), lit("")))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def has_word(text: Column) -> Column:
    """The first character settles nearly every case, without the cost of a pattern."""
    return (F.ascii(text) > ord(" ")) | text.rlike(f"[^{WHITESPACE_CHARS}]")


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` evaluated once.

    An expression that is used inside an array function is otherwise evaluated for every element,
    which makes the work grow with the square of a text's length.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """``value`` as a column of a ``select`` that the optimizer does not copy into later filters."""
    return explode(F.array(value))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of an array of non-negative integers, in log2(size) sweeps."""

    def sweep(totals: Column, level: Column) -> Column:
        step = F.pow(lit(2), level).cast("int")
        return transform(
            totals,
            lambda total, at: combine(total, coalesce(get(totals, at - step), lit(0))),
        )

    def sweeps(array: Column) -> Column:
        last_level = ceil(log2(greatest(size(array), lit(2)))).cast("int") - 1
        return aggregate(sequence(lit(0), last_level), array, sweep)

    return bind(values, sweeps)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name
