import zlib
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed_by_best_fit
from tests.support import collect_by_key, load, records

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _make_article(seed: int) -> list[str]:
    return [f"Of the {generate_text(10 * seed + n, 20)} and so on." for n in range(4)]


def _run_stages(spark, docs, output_dir) -> dict[str, list[dict]]:
    results, columns = {}, docs.columns
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        apply_stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results[name] = records(docs)
    return results


def test_each_stage_processes_previous_stage_output(spark, table, tmp_path):
    texts = {n: "\n".join(_make_article(n)) for n in (1, 2, 3)}
    texts |= {
        4: "\n".join([_make_article(1)[0], *_make_article(4)]),
        5: texts[2],
        6: " ".join(_make_article(3)),
        7: None,
        8: "",
        9: "buy now " * 100,
        10: f"The long one and the {generate_text(500, 30_000)}.",
    }
    sources = {1: None, 10: "books"}
    rows = [(n, text, None, sources.get(n, "web"), None) for n, text in texts.items()]
    outputs = _run_stages(
        spark, with_conflicting_columns(table(SCHEMA, [*rows, rows[1]])), tmp_path
    )

    def get_doc_ids(stage: str) -> list[int]:
        return sorted(row["doc_id"] for row in outputs[stage])

    assert get_doc_ids("quality_rules") == [1, 2, 2, 3, 4, 5, 6, 10]
    assert get_doc_ids("line_dedup") == [1, 2, 2, 3, 4, 6, 10]
    assert get_doc_ids("near_dedup") == [1, 2, 3, 4, 10]
    assert get_doc_ids("mix_sources") == [1, 1, 2, 2, 3, 3, 4, 4, 10]
    packed_doc_ids = [
        row["doc_id"] for row in outputs["pack_sequences"] if row["piece"] == 0
    ]
    assert sorted(packed_doc_ids) == get_doc_ids("mix_sources")

    deduplicated_doc = next(row for row in outputs["mix_sources"] if row["doc_id"] == 4)
    assert deduplicated_doc["text"] == "\n".join(_make_article(4))
    assert deduplicated_doc["n_chars"] == len(deduplicated_doc["text"])
    assert_conflicting_columns_preserved(outputs["mix_sources"])


def test_all_stages_handle_empty_input(spark, table, tmp_path):
    assert not any(_run_stages(spark, table(SCHEMA, []), tmp_path).values())


def test_pipeline_packs_only_high_quality_deduplicated_documents(
    spark, small_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    corpus_pipeline.main([small_dir, str(tmp_path)])
    assert set(checkpoint_dir.iterdir()) == existing_checkpoints

    packed_rows = records(corpus_pipeline.run(spark, small_dir))
    assert_packed_by_best_fit(packed_rows, 1024)
    sequences = collect_by_key(
        spark.read.parquet(str(tmp_path / "sequences")), "sequence_id"
    )
    bytes_written = sum(len(sequence["ids"]) for sequence in sequences.values())
    assert bytes_written == 4 * sum(piece["length"] for piece in packed_rows)
    for piece in packed_rows:
        token_bytes = sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :]
        assert zlib.crc32(token_bytes[: 4 * piece["length"]]) == piece["ids_crc32"]

    doc_counts = Counter(row["doc_id"] for row in packed_rows if row["piece"] == 0)
    documents = load(small_dir, "documents")
    labels = load(small_dir, "labels")
    assert set(doc_counts.values()) == {1, 2}
    assert documents.text[documents.doc_id.isin(doc_counts)].is_unique
    assert labels.quality[labels.doc_id.isin(doc_counts)].all()
    assert len(doc_counts) == pytest.approx(0.7 * len(documents), rel=0.25)
