"""Helpers for running SQL, reading results and comparing them."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

NAN, INF = math.nan, math.inf


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Load a table into pandas for reference checks, replacing infinities with NaN."""
    return pd.read_parquet(Path(data_dir, f"{name}.parquet")).replace([INF, -INF], NAN)


def to_sorted_pandas(df, *key_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by `key_cols`. Keys must be unique."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(key_cols), verify_integrity=True)
        .sort_index()
    )


def records(df) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_column(df, name: str, order_by: str = "employee_id") -> list:
    return [row[name] for row in sorted(records(df), key=lambda row: row[order_by])]


def collect_by_key(df, *key_cols: str) -> dict:
    """Collect rows into a dictionary keyed by `key_cols`. Keys must be unique."""
    rows = records(df)
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def get_query_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"Expected {mismatches} in {actual_row}"


def _columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    other_cols = [name for name in table.column_names if name not in float_cols]

    def sort_key(row):
        exact_key = [(row[name] is None, str(row[name])) for name in other_cols]
        return exact_key, [(row[name] is None, row[name] or 0) for name in float_cols]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
