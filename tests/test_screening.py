"""Tests for export validation: shuffled columns and deduplication."""

import re

from rosterlens.plans import intake
from rosterlens.sources.schemas import EMPLOYEE_EXPORT, schema_to_ddl
from rosterlens.sources.tables import read_table, write_table
from tests.support import assert_tables_equal, get_query_plan, utc

LABELS = {"level": ["Mid"], "department": ["Sales"], "gender": ["Female"]}
VALID_ROW = {
    "employee_id": 1,
    "exported_at": utc(2024, 10, 1),
    "level": "Mid",
    "department": "Sales",
    "gender": "Female",
    "hire_date": "2020-01-01",
    "is_active": "yes",
    "salary": "50000",
}


def _make_export_df(table, rows):
    return table(
        schema_to_ddl(EMPLOYEE_EXPORT),
        [list(map(row.get, EMPLOYEE_EXPORT)) for row in rows],
    )


def test_shuffles_only_export_columns(spark, odd_dir, tmp_path, monkeypatch):
    plans = []

    def capture_plan_and_write(df, path, split_by):
        plans.append(get_query_plan(df))
        return write_table(df, path, split_by)

    monkeypatch.setattr(intake, "write_table", capture_plan_and_write)
    export_df = read_table(spark, odd_dir, "employee_export")
    intake.validate_export(export_df, LABELS, tmp_path)
    (exchange_input,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    assert sorted(re.findall(r"(\w+)#\d+", exchange_input)) == sorted(export_df.columns)


def test_drops_only_exact_duplicates_even_with_null_or_repeated_keys(table, tmp_path):
    valid_rows = [
        VALID_ROW,
        {**VALID_ROW, "notes": ""},
        {**VALID_ROW, "salary": "50000.0"},
    ]
    missing_salary_rows = [{**VALID_ROW, "salary": None}, {**VALID_ROW, "salary": ""}]
    invalid_rows = [*missing_salary_rows, {**VALID_ROW, "employee_id": None}, {}]
    result = intake.validate_export(
        _make_export_df(table, (valid_rows + invalid_rows) * 3), LABELS, tmp_path
    )
    assert_tables_equal(
        result.accepted.toArrow(), _make_export_df(table, valid_rows).toArrow()
    )
    assert_tables_equal(
        result.quarantine.toArrow(), _make_export_df(table, invalid_rows).toArrow()
    )
    assert [row.problem for row in result.problems.collect()] == ["missing"] * 11


def test_empty_export_produces_empty_tables(table, tmp_path):
    result = intake.validate_export(_make_export_df(table, []), LABELS, tmp_path)
    assert all(df.isEmpty() for df in result)
