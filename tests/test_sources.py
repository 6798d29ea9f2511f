"""Tests for CSV and Parquet I/O, JSON documents and versioned tables."""

import json
from dataclasses import replace

import pytest

from rosterlens.sources.documents import read_metrics, write_document
from rosterlens.sources.schemas import EMPLOYEE_EXPORT, normalise_column_names
from rosterlens.sources.stored_table import VersionedTable
from rosterlens.sources.tables import (
    read_csv,
    read_input,
    require_no_path_overlap,
    write_csv,
    write_table,
)
from tests.odd_tables import NOTES
from tests.support import INF, NAN, assert_tables_equal, records, utc


@pytest.mark.parametrize(
    "columns", [("id", "note", "at"), ("note", "at", "id"), ("at", "note")]
)
def test_csv_round_trip_preserves_values_in_any_column_order(
    spark, table, tmp_path, columns
):
    timestamps = [
        utc(1, 1, 1),
        utc(2024, 11, 3, 8, 30, 0, 1),
        utc(9999, 12, 31, 23, 59, 59),
        None,
    ]
    rows = [
        (2**63 - 1, note or None, timestamp)
        for note in NOTES
        for timestamp in timestamps
    ]
    source_df = (
        table("id bigint, note string, at timestamp", rows)
        .select(*columns)
        .repartition(3)
    )
    write_csv(source_df, tmp_path)
    loaded_df = read_csv(spark, tmp_path, dict(source_df.dtypes))
    assert_tables_equal(loaded_df.toArrow(), source_df.toArrow())


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    text = '\N{BYTE ORDER MARK} Hire Date,Cost.Centre,EMPLOYEE ID\r\n2020-01-05,"A,1",7\r\n'
    (tmp_path / "export.csv").write_bytes(text.encode())
    df = read_input(spark, tmp_path / "export.csv", EMPLOYEE_EXPORT)
    assert records(df) == [
        {"hire_date": "2020-01-05", "cost.centre": "A,1", "employee_id": 7}
    ]


def test_mismatched_csv_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("level,gender\nMid,Male\n")
    (tmp_path / "b.csv").write_text("gender,level\nMale,Mid\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, tmp_path, {}).collect()


def test_duplicate_normalised_column_names_raise():
    with pytest.raises(ValueError, match="hire_date"):
        normalise_column_names(["Hire Date", "hire_date"])


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_csv(spark, tmp_path / "absent", {})
    with pytest.raises(FileNotFoundError, match="holds no data file"):
        read_input(spark, tmp_path, {})


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_write_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path, write
):
    write(spark.range(0, 9, 1, 3), tmp_path)
    write(spark.range(0), tmp_path)
    assert records(read_input(spark, tmp_path, {})) == []
    (tmp_path / "minutes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="minutes.txt"):
        write(spark.range(1), tmp_path)


def test_output_path_must_not_contain_input_path(spark):
    require_no_path_overlap(spark, "/data/export", "/data/exp", "/data/export/out")
    with pytest.raises(ValueError, match="would replace the input"):
        require_no_path_overlap(spark, "/data/export", "file:///data/")


def test_documents_are_standard_json(spark, tmp_path):
    path = tmp_path / "report.json"
    write_document(spark, {"groups": {"old": 1}}, path)
    write_document(spark, {"groups": {"a": NAN, 'ü"': 2, "": -INF}}, path)
    assert json.loads(path.read_bytes()) == {"groups": {"a": None, 'ü"': 2, "": None}}
    metrics_df = read_metrics(spark, path, "groups map<string, double>")
    assert dict(metrics_df.collect()) == {
        "groups/a": None,
        'groups/ü"': 2,
        "groups/": None,
    }


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), ["key"], "key int, value int", changes_per_snapshot=2
    )


def test_upserts_accumulate_across_snapshots_and_are_idempotent(table, stored):
    expected = {}
    for version in range(6):
        changes = {version % 3: version, 10 + version: version, None: version}
        stored.upsert(table(stored.schema, changes.items()), version)
        stored.upsert(table(stored.schema, [(0, -1)]), version)
        assert dict(stored.read(before=version).collect()) == expected
        expected |= changes
    assert_tables_equal(
        stored.read().toArrow(), table(stored.schema, expected.items()).toArrow()
    )
    assert len(stored.superseded()) == 3


def test_retention_deletes_only_versions_from_current_run(
    spark, table, stored, tmp_path
):
    stored.upsert(table(stored.schema, [(0, 0)]), 0)
    reopened_table = replace(stored, snapshots_kept=2)
    for version in range(1, 11):
        reopened_table.upsert(table(stored.schema, [(version, version)]), version)
    assert sorted(int(path.stem) for path in tmp_path.iterdir()) == [0, 6, 7, 8, 9, 10]
    assert dict(reopened_table.read().collect()) == {n: n for n in range(11)}


def test_key_lookup_returns_latest_rows_without_duplicates(table, stored):
    stored.upsert(table(stored.schema, [(1, 1), (2, 1), (3, 1)]), 0)
    stored.upsert(table(stored.schema, [(2, 2), (4, 2)]), 1)
    keys_df = table("key int", [(1,), (2,), (2,), (9,)])
    assert sorted(stored.read(among=keys_df).collect()) == [(1, 1), (2, 2)]


def test_failed_upsert_leaves_table_unchanged(table, stored):
    stored.upsert(table(stored.schema, [(1, 1)]), 0)
    updates_df = table(stored.schema, [(1, 2), (2, 0)]).repartition(2)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        stored.upsert(updates_df.selectExpr("key", "int(1 / value) AS value"), 1)
    assert (dict(stored.read().collect()), stored.next_version()) == ({1: 1}, 1)
    stored.upsert(updates_df, 1)
    assert dict(stored.read().collect()) == {1: 2, 2: 0}
