"""Run a pipeline of corpus stages, checkpointing each output so an interrupted run can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, zeroifnull

from rosterlens.runtime.filesystem import Location, join_path
from rosterlens.runtime.scratch import scratch_scope
from rosterlens.sources.documents import Document, read_document, write_document
from rosterlens.sources.tables import (
    read_table,
    require_no_path_overlap,
    table_path,
    write_table,
)

REPORT_FILE = "stages.json"

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str,
    resume: bool = False,
) -> DataFrame:
    """Run the stages on ``documents``, write each result under its stage name, and return the last.

    The report in ``output_dir`` lists the completed stages with their output row and text byte
    counts. With ``resume``, completed stages are skipped, so the input documents must not change
    between runs. A run with a different input directory or different stages cannot be resumed.
    """
    stage_paths = {name: join_path(output_dir, name) for name, _ in stages}
    require_no_path_overlap(
        spark, table_path(data_dir, "documents"), *stage_paths.values()
    )
    docs = read_table(spark, data_dir, "documents")

    report_path = join_path(output_dir, REPORT_FILE)
    report = {"input": str(data_dir), "stages": {}}
    if resume and Location(spark, report_path).exists():
        report = read_document(spark, report_path)
    completed = report["stages"]
    if (
        report["input"] != str(data_dir)
        or list(completed) != list(stage_paths)[: len(completed)]
    ):
        raise ValueError(
            f"{output_dir} holds a run on other input or with other stages"
        )
    # Write the report first to invalidate stale stage outputs left by an earlier run.
    write_document(spark, report, report_path)

    for name, apply_stage in stages:
        if name not in completed:
            with scratch_scope():
                completed[name] = _write_with_metrics(
                    apply_stage(spark, docs, data_dir), stage_paths[name]
                )
            write_document(spark, report, report_path)
        docs = spark.read.parquet(stage_paths[name])
    return docs


def _write_with_metrics(df: DataFrame, path: str) -> Document:
    metrics = [count("*").alias("rows")]
    observation = Observation()
    if "text" in df.columns:
        metrics.append(zeroifnull(F.sum(octet_length("text"))).alias("text_bytes"))
    write_table(df.observe(observation, *metrics), path)
    return dict(observation.get)
