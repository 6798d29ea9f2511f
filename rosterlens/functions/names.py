"""Quoting for column names that come from external headers and may contain any character."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Escape ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def verbatim(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return col(quoted(name))
