import json

import pytest

from rosterlens.llm.stages import REPORT_FILE, run_stages


def _make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def _interrupt_stage(spark, docs, data_dir):
    raise InterruptedError


@pytest.fixture
def run(spark, corpus, tmp_path):
    """Provide a function that runs named stages on four documents and returns the remaining IDs."""
    corpus([None, "a", "bb", "héé"]).write.parquet(str(tmp_path / "documents.parquet"))

    def run_and_collect_ids(resume: bool = False, **stages) -> list[int]:
        result_df = run_stages(
            spark, [*stages.items()], tmp_path, tmp_path / "out", resume
        )
        return sorted(row.doc_id for row in result_df.collect())

    return run_and_collect_ids


def test_report_records_row_and_byte_counts_per_stage(run, tmp_path):
    assert (
        run(
            first=_make_filter_stage("doc_id != 1"),
            second=_make_filter_stage("doc_id > 9"),
        )
        == []
    )
    assert json.loads((tmp_path / "out" / REPORT_FILE).read_bytes())["stages"] == {
        "first": {"rows": 3, "text_bytes": 7},
        "second": {"rows": 0, "text_bytes": 0},
    }


def test_resume_skips_completed_stages_and_ignores_stale_output(run):
    assert run(
        resume=True,
        first=_make_filter_stage("true"),
        second=_make_filter_stage("doc_id < 3"),
    ) == [0, 1, 2]
    with pytest.raises(InterruptedError):
        run(first=_make_filter_stage("doc_id > 0"), second=_interrupt_stage)
    assert run(
        resume=True, first=_interrupt_stage, second=_make_filter_stage("doc_id < 3")
    ) == [1, 2]
    assert run(resume=True, first=_interrupt_stage, second=_interrupt_stage) == [1, 2]


def test_resume_rejects_mismatched_stages(run):
    run(first=_make_filter_stage("true"))
    with pytest.raises(ValueError, match="other stages"):
        run(resume=True, other=_interrupt_stage, first=_interrupt_stage)
