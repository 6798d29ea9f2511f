"""Tests that streaming matches batch regardless of arrival order, batch boundaries or restarts."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterlens.model.classifier import AttritionModel
from rosterlens.queries.sql import render_statement
from rosterlens.runtime.limits import MAX_LOOKUP_ROWS
from rosterlens.session import configured
from rosterlens.sources.schemas import EMPLOYEE_EXPORT
from rosterlens.sources.tables import read_table
from rosterlens.streaming import employees, monitors, scoring, statuses
from rosterlens.streaming.feed import StreamConfig
from tests.odd_tables import write_rows
from tests.support import assert_tables_equal, collect_by_key, run_sql, utc

STATEFUL_JOBS = {
    "stream_clean_export": (employees.start_clean_export, "employee_export"),
    "stream_attrition_by_department": (
        employees.start_attrition_by_department,
        "employee_export",
    ),
    "stream_manager_changes": (employees.start_manager_changes, "manager_history"),
    "stream_pay_gap": (monitors.start_pay_gap, "pay_records"),
    "stream_monthly_metrics": (monitors.start_monthly_metrics, "score_log"),
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a stream config with an empty source directory and one file per micro-batch."""
    (tmp_path / "inbox").mkdir()
    return StreamConfig(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), batch_bytes=1
    )


def _write_source_files(
    config: StreamConfig, data_dir: str, name: str, *shards: int
) -> None:
    rows = pq.read_table(Path(data_dir, f"{name}.parquet"))
    indices = random.Random(0).sample(range(len(rows)), len(rows))
    for shard in shards:
        pq.write_table(
            rows.take(indices[shard::3]), Path(config.source, f"{shard}.parquet")
        )


def _delete_last_commit(config: StreamConfig) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(config.path("checkpoint"), "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink()


def test_alerts_reuse_initial_baselines_after_restart(spark, feed, odd_dir):
    _write_source_files(feed, odd_dir, "talent_profiles", 0)
    scoring.start_high_risk_alerts(
        feed, read_table(spark, odd_dir, "talent_profiles")
    ).finish()
    _delete_last_commit(feed)
    _write_source_files(feed, odd_dir, "talent_profiles", 1, 2)
    alerts_df = scoring.start_high_risk_alerts(feed).finish()
    assert_tables_equal(
        alerts_df.toArrow(),
        run_sql(render_statement("stream_high_risk_alerts"), odd_dir),
    )


def test_baselines_too_large_to_broadcast_use_salted_join(spark, feed, odd_dir, capsys):
    _write_source_files(feed, odd_dir, "talent_profiles", 0)
    with configured(spark, {MAX_LOOKUP_ROWS: 2}):
        job = scoring.start_high_risk_alerts(feed)
    job.finish()
    job.query.explain()
    assert re.search(r"SortMergeJoin \[department#\d+, _salt", capsys.readouterr().out)


def test_scoring_reuses_initial_model_after_restart(spark, feed, odd_dir):
    cases_df = read_table(spark, odd_dir, "attrition_cases")
    model = AttritionModel.fit(cases_df)
    _write_source_files(feed, odd_dir, "attrition_cases", 0, 1)
    scoring.start_attrition_scores(feed, model).finish()
    _delete_last_commit(feed)
    _write_source_files(feed, odd_dir, "attrition_cases", 2)
    scores_df = scoring.start_attrition_scores(feed).finish()
    assert_tables_equal(
        scores_df.toArrow(), model.score(cases_df).select(scores_df.columns).toArrow()
    )


def test_running_stream_retracts_superseded_versions(spark, feed):
    def ingest_and_get_counts(day: int, department: str, is_active: str) -> dict:
        version = {"exported_at": utc(2024, 10, day), "department": department}
        row = {"employee_id": 1, "is_active": is_active, **version}
        staging_path = Path(feed.source, f".{day}.parquet")
        write_rows(staging_path, EMPLOYEE_EXPORT, [row])
        staging_path.rename(staging_path.with_name(f"{day}.parquet"))
        job.query.processAllAvailable()
        job.query.processAllAvailable()
        totals = collect_by_key(job.result(), "department")
        return {
            name: (row["headcount"], row["attritions"]) for name, row in totals.items()
        }

    config = StreamConfig(spark, feed.source, feed.folder, interval="0 seconds")
    job = employees.start_attrition_by_department(config)
    try:
        assert ingest_and_get_counts(2, "HR", "yes") == {"HR": (1, 0)}
        assert ingest_and_get_counts(3, "Sales", "no") == {"Sales": (1, 1)}
        assert ingest_and_get_counts(1, "Legal", "yes") == {"Sales": (1, 1)}
        assert ingest_and_get_counts(4, "Sales", "on leave") == {}
    finally:
        job.query.stop()


@pytest.mark.parametrize("within", ["", "0.parquet"], ids=["folder", "file"])
def test_cleaning_uses_rocksdb_state_store_and_no_python_udfs(
    spark, feed, odd_dir, capsys, within
):
    _write_source_files(feed, odd_dir, "employee_export", 0)
    job = employees.start_clean_export(
        StreamConfig(spark, str(Path(feed.source, within)), feed.folder)
    )
    assert spark.streams.active == []
    job.finish()
    assert (
        "rocksdbGetCount"
        in job.query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    job.query.explain()
    assert not re.search("Arrow|Python|Pandas", capsys.readouterr().out)


def test_single_record_batch_reads_and_updates_one_state_row(feed):
    version = {"exported_at": utc(2024, 10, 1), "department": "HR", "is_active": "yes"}
    active_rows = [{"employee_id": n, **version} for n in range(5000)]
    write_rows(Path(feed.source, "all.parquet"), EMPLOYEE_EXPORT, active_rows)
    employees.start_attrition_by_department(feed).finish()

    terminated_row = {
        **active_rows[7],
        "exported_at": utc(2024, 10, 2),
        "is_active": "no",
    }
    write_rows(Path(feed.source, "one.parquet"), EMPLOYEE_EXPORT, [terminated_row])
    job = employees.start_attrition_by_department(feed)
    assert job.finish().collect() == [("HR", 5000, 1, 0.0002)]
    (state,) = job.query.lastProgress["stateOperators"]
    assert (state["numRowsUpdated"], state["customMetrics"]["rocksdbGetCount"]) == (
        1,
        1,
    )


def test_backlog_uses_few_state_rows_and_bounded_arrow_batches(
    spark, feed, monkeypatch
):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    batch_limits = []
    original_move_totals = employees._move_totals

    def capture_batch_limit(totals, deltas_df, batch_id):
        batch_limits.append(int(deltas_df.sparkSession.conf.get(conf_key)))
        original_move_totals(totals, deltas_df, batch_id)

    monkeypatch.setattr(employees, "_move_totals", capture_batch_limit)
    version = {"exported_at": utc(2024, 10, 1), "department": "HR", "is_active": "yes"}
    active_rows = [{"employee_id": n, **version} for n in range(5000)]
    write_rows(Path(feed.source, "all.parquet"), EMPLOYEE_EXPORT, active_rows)
    job = employees.start_attrition_by_department(feed)
    assert job.finish().collect() == [("HR", 5000, 0, 0.0)]
    assert job.query.lastProgress["stateOperators"][0]["numRowsUpdated"] == 5
    assert (batch_limits, spark.conf.get(conf_key)) == ([625], "10000")


def test_job_without_layout_metadata_resumes_from_existing_state(
    feed, odd_dir, monkeypatch
):
    _write_source_files(feed, odd_dir, "employee_export", 0, 1)
    with monkeypatch.context() as patch:
        patch.setattr(employees, "entry_id_bits", lambda _: 6)
        employees.start_attrition_by_department(feed).finish()
    assert statuses.entry_id_bits(feed) == 6
    _write_source_files(feed, odd_dir, "employee_export", 2)
    totals = employees.start_attrition_by_department(feed).finish().toArrow()
    assert_tables_equal(
        totals, run_sql(render_statement("stream_attrition_by_department"), odd_dir)
    )


def test_counts_each_employee_once_with_edge_case_ids_and_many_versions(feed):
    versions = [
        (None, utc(2024, 10, 1), "HR", "yes"),
        (1, None, "HR", "yes"),
        (2, utc(2024, 10, 1), None, "yes"),
        (3, utc(2024, 10, 1), "", "yes"),
        (4, utc(2024, 10, 1), "HR", None),
        *[
            (n, utc(2024, 10, 1), "HR", "yes")
            for n in (-(2**63), -1, 0, 1023, 1024, 2**63 - 1)
        ]
        * 2,
        *[(5, utc(2024, 10, 1 + n % 28), "Legal", "yes") for n in range(2000)],
        (5, utc(2024, 11, 1), "Sales", "no"),
    ]
    random.Random(0).shuffle(versions)
    columns = ("employee_id", "exported_at", "department", "is_active")
    rows = [dict(zip(columns, version, strict=True)) for version in versions]
    write_rows(Path(feed.source, "odd.parquet"), EMPLOYEE_EXPORT, rows)
    totals_df = employees.start_attrition_by_department(feed).finish()
    assert sorted(totals_df.collect()) == [("HR", 6, 0, 0.0), ("Sales", 1, 1, 1.0)]


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_empty_source_produces_empty_result(feed, name):
    start_job, _ = STATEFUL_JOBS[name]
    assert start_job(feed).finish().isEmpty()
