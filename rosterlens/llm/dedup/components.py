"""Distributed union-find: connected components by hooking and pointer jumping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from rosterlens.llm.common.steps import (
    delete_staged,
    as_lookup_table,
    with_join_hint,
    materialize,
)
from rosterlens.runtime.scratch import StagedTable

_JUMPS_PER_PASS = 2


def canonical_edge(src: Column, dst: Column) -> list[Column]:
    """Return an edge's columns, with the larger id as ``id`` and the smaller as ``component``."""
    return [greatest(src, dst).alias("id"), least(src, dst).alias("component")]


def connected_components(edges: StagedTable) -> StagedTable:
    """Label each ``id`` with the smallest id reachable from it, as ``component``.

    ``edges`` is a staged table of ``canonical_edge`` rows and is deleted by this call. The smallest
    id of each component has no output row. The labels are valid edges, so they can be unioned with
    new edges and passed back in.

    Each iteration hooks every id to its smallest neighbour (union), follows the parent pointers a
    few steps (find), and contracts each edge to the ancestors of its endpoints. Paths shrink by a
    constant factor per iteration. Neighbours are only aggregated with ``min``, never collected.
    """
    while True:
        parents = materialize(
            edges.rows.groupBy("id").agg(F.min("component").alias("component"))
        )
        contracted = materialize(
            _contract_edges(edges.rows, parents), unsettled=count_if("crossing")
        )
        delete_staged(edges, parents)
        edges = StagedTable(
            contracted.rows.drop("crossing"),
            contracted.row_count,
            {},
            contracted.folder,
        )
        if not contracted.metrics["unsettled"]:
            return edges


def with_component(
    df: DataFrame, labels: DataFrame, id_col: str, name: str
) -> DataFrame:
    """Add the component label of ``id_col`` as column ``name``, defaulting to the id itself."""
    labelled = df.join(labels.toDF("_id", "_label"), col(id_col) == col("_id"), "left")
    return labelled.withColumn(name, coalesce("_label", id_col)).drop("_id", "_label")


def _contract_edges(edges: DataFrame, parents: StagedTable) -> DataFrame:
    """Return an edge from each id to its ancestor, plus ``crossing`` edges between ancestors."""
    ancestors = parents.rows
    for _ in range(_JUMPS_PER_PASS):
        ancestors = with_component(
            ancestors, as_lookup_table(parents), "component", "component"
        )
    ancestors = with_join_hint(ancestors, parents.row_count)
    endpoints = with_component(edges, ancestors, "id", "one")
    endpoints = with_component(endpoints, ancestors, "component", "other")

    def edge_struct(src_col: str, dst_col: str, crossing: bool = False) -> Column:
        return struct(
            *canonical_edge(col(src_col), col(dst_col)), lit(crossing).alias("crossing")
        )

    new_edges = [
        edge_struct("id", "one"),
        edge_struct("component", "other"),
        edge_struct("one", "other", crossing=True),
    ]
    return (
        endpoints.select(inline(array(*new_edges)))
        .filter(col("id") != col("component"))
        .groupBy("id", "component")
        .agg(bool_or("crossing").alias("crossing"))
    )
