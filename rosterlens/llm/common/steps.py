"""Staging of intermediate tables in multi-step jobs, and size-based join hints."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from rosterlens.runtime.scratch import StagedTable, stage
from rosterlens.session import configured

MAX_BROADCAST_BYTES = "spark.rosterlens.maxBroadcastBytes"

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}
_FIELD_BYTES = 8


def materialize(rows: DataFrame, **metrics: Column) -> StagedTable:
    """Write ``rows`` to shared storage and clean up the shuffle files used to compute them.

    Downstream steps read only the staged table, so peak local disk usage is that of the largest
    step rather than the sum of all steps, and executor loss recomputes at most the current step.
    """
    with configured(rows.sparkSession, _STEP_SETTINGS):
        return stage(rows, **metrics)


def as_lookup_table(table: StagedTable, extra_bytes: int = 0) -> DataFrame:
    """Hint a staged table as a join's build side; ``extra_bytes`` covers strings and arrays."""
    return with_join_hint(table.rows, table.row_count, extra_bytes)


def with_join_hint(rows: DataFrame, max_rows: int, extra_bytes: int = 0) -> DataFrame:
    """Hint a join's build side: broadcast if its estimated size fits the limit, else shuffle hash.

    In a shuffle hash join, adaptive query execution splits the other side's skewed partitions.
    """
    estimated_bytes = max_rows * _FIELD_BYTES * (len(rows.columns) + 1) + extra_bytes
    broadcast_limit = int(
        rows.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(16 * 1024**2))
    )
    return rows.hint(
        "broadcast" if estimated_bytes <= broadcast_limit else "shuffle_hash"
    )


def materialize_semi_join(
    rows: DataFrame, ids_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> StagedTable:
    """Semi-join ``rows`` to the distinct ids in ``ids_df``, apply ``transform`` and materialize."""
    staged_ids = materialize(ids_df.select("id").distinct())
    staged_result = materialize(
        transform(rows.join(as_lookup_table(staged_ids), "id", "semi"))
    )
    delete_staged(staged_ids)
    return staged_result


def delete_staged(*tables: StagedTable | None) -> None:
    """Delete staged tables that will not be read again."""
    for table in filter(None, tables):
        table.folder.remove()
