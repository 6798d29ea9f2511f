"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. See the operator docstrings for edge-case handling.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, length, size

from rosterlens.llm.common.columns import (
    has_word,
    unique_column_name,
    sanitize_text,
    words,
)
from rosterlens.llm.common.steps import delete_staged, materialize
from rosterlens.llm.dedup.documents import drop_near_duplicates
from rosterlens.llm.dedup.lines import deduplicate_lines
from rosterlens.llm.mixing.selection import plan_mix
from rosterlens.llm.quality import filter_by_quality
from rosterlens.llm.queries import MIX_SETTINGS, TOKENIZER_FILE, packing_manifest
from rosterlens.llm.stages import run_stages
from rosterlens.llm.tokens.encoding import Vocabulary
from rosterlens.llm.tokens.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from rosterlens.session import build_session
from rosterlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with no text."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = deduplicate_lines(docs, report_as=removed_col)
    filtered_df = deduped_df.filter(
        (size(removed_col) == 0) | has_word(col("text"))
    ).drop(removed_col)
    if "n_chars" in docs.columns:
        return filtered_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return filtered_df


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights by word count. Upsampling duplicates rows."""
    sources = array("source")
    mix_plan = plan_mix(docs, MIX_SETTINGS, sources, size(words(sanitize_text())))
    return mix_plan.sample(docs, sources, has_word(sanitize_text()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the manifest that assigns each document piece a position in a sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    prev_staged = None
    for _, apply_stage in STAGES:
        staged = materialize(apply_stage(spark, docs, sf_dir))
        delete_staged(prev_staged)
        docs, prev_staged = staged.rows, staged
    return docs


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the token id sequences described by the ``pack_sequences`` manifest."""
    return assemble_sequences(
        pack_pieces(tokenize_and_split(docs, Vocabulary.load(TOKENIZER_FILE)))
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Filter, deduplicate, mix and pack a corpus; write each stage's output and the sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to write to")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the finished stages"
    )
    arguments = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    stages = [*STAGES[:-1], ("sequences", training_sequences)]
    run_stages(spark, stages, arguments.data_dir, arguments.output, arguments.resume)


if __name__ == "__main__":
    main()
