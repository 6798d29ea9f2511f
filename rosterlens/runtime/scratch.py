"""Intermediate tables staged in the cluster's shared directory.

Results that are read several times, or produced by a loop iteration, are written as Parquet under
``spark.checkpoint.dir``. This truncates lineage, tolerates executor loss, enables column pruning
in later reads, and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rosterlens.runtime.filesystem import ManagedDirectory, join_path

_scoped_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    directory = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if directory:
        return directory
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlens-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Create an empty directory in shared storage, deleted on scope exit or application exit."""
    name = f"rosterlens-{purpose}-{uuid.uuid4().hex}"
    directory = ManagedDirectory(spark, join_path(get_shared_dir(spark), name))
    if (scope := _scoped_dirs.get()) is not None:
        scope.append(directory)
    return directory


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block; they must not be read later."""
    directories: list[ManagedDirectory] = []
    token = _scoped_dirs.set(directories)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for directory in directories:
            directory.remove()


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Let scratch directories created in the block outlive any enclosing ``scratch_scope``."""
    token = _scoped_dirs.set(None)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)


@dataclass(frozen=True)
class StagedTable:
    """A staged intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]
    folder: ManagedDirectory


def stage(df: DataFrame, **metrics: Column) -> StagedTable:
    """Write ``df`` to a scratch table, computing the aggregate ``metrics`` in the same pass.

    Metrics are collected in the write tasks, and each task counts once even if it is retried.
    """
    spark = df.sparkSession
    directory = create_scratch_dir(spark, "stage")
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    observed = df.observe(observation, count("*").alias("_row_count"), *metric_exprs)
    observed.write.mode("append").parquet(directory.path)

    metric_values = dict(observation.get)
    staged = spark.read.schema(df.schema).parquet(directory.path)
    return StagedTable(
        staged, metric_values.pop("_row_count"), metric_values, directory
    )
