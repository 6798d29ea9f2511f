"""Cluster similar texts from LSH buckets without enumerating every pair in a bucket.

The result is equivalent to comparing every pair that shares a bucket. Texts that are already
connected need no comparison, so buckets are processed iteratively:

1. The smallest id in each bucket is its pivot and is compared with the other members. This takes
   one comparison per member and connects most duplicate groups, regardless of size.
2. A bucket is resolved once its remaining members are in one component. Each unresolved bucket
   selects more pivots, which are compared only with members of other components and then removed
   from the bucket.
3. Boilerplate shared by many unrelated texts creates a huge bucket that never becomes connected.
   Its members are pruned if too few of their shingles occur in other components to allow a match.

Compact sketches filter out most candidate pairs before the texts are joined in. The number of
pivots grows 64-fold per iteration, so even a huge bucket takes only a few iterations. Its
comparisons are partitioned into tiles, which Spark distributes across the cluster.
"""

from itertools import count
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rosterlens.llm.common.steps import (
    delete_staged,
    as_lookup_table,
    materialize_semi_join,
    materialize,
)
from rosterlens.llm.dedup.components import (
    connected_components,
    canonical_edge,
    with_component,
)
from rosterlens.runtime.scratch import StagedTable

PIVOT_GROWTH = 64
TILE_SIDE = 1024


class Similarity(Protocol):
    """Interface for matching texts whose shingle sets meet a Jaccard similarity threshold."""

    threshold_percent: int

    def shingles(self, texts: DataFrame) -> DataFrame:
        """Return one (``id``, ``shingle``) row per distinct shingle of each text."""

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the (``pivot``, ``id``) pairs whose full ``pivot_text`` and ``text`` are similar.

        The ``sizes`` column holds the sum of the two texts' distinct shingle counts.
        """

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Return each text's ``id`` and ``sketch``, a few longs starting with its shingle count."""

    def may_link(self, sketch: Column, other_sketch: Column) -> Column:
        """Return a predicate that is false when the sketches rule out a match."""


def cluster_near_duplicates(
    buckets: DataFrame, texts: DataFrame, similarity: Similarity
) -> StagedTable:
    """Return the ``connected_components`` labels for the verified matches within buckets.

    ``buckets`` has columns ``id`` and ``bucket``; ``texts`` has ``id`` and ``text``. Both may
    contain duplicate rows. Only texts that share a bucket with another are staged for comparison.
    """
    members = _find_shared_buckets(buckets)
    pivot_pairs = materialize(members.rows.select("pivot", "id").distinct())
    candidate_ids = pivot_pairs.rows.select(explode(array("pivot", "id")).alias("id"))
    candidates = materialize_semi_join(texts, candidate_ids, lambda df: df.distinct())
    sketches = materialize(similarity.sketches(candidates.rows))
    pivot_sketches = sketches.rows.toDF("pivot", "pivot_sketch")
    candidate_pairs = sketches.rows.join(as_lookup_table(pivot_pairs), "id").join(
        pivot_sketches, "pivot"
    )
    labels = _add_links(
        None,
        _prefilter_candidate_pairs(candidate_pairs, similarity),
        candidates.rows,
        similarity,
    )

    pending, unlinkable = members.rows, None
    for iteration in count(1):
        previous_members = members
        members = _find_unresolved_buckets(
            pending.select("bucket", "id"), labels, iteration
        )
        delete_staged(previous_members, unlinkable)
        if members is None:
            break
        pairs = _prefilter_candidate_pairs(
            _meetings(members.rows, sketches.rows), similarity
        )
        labels = _add_links(labels, pairs, candidates.rows, similarity)
        if not members.metrics["crowded"]:
            break
        pending = members.rows.filter("crowded AND NOT is_pivot")
        if members.metrics["huge"]:
            unlinkable = _find_unlinkable_members(
                pending, labels, candidates.rows, similarity
            )
            pending = pending.join(as_lookup_table(unlinkable), "id", "anti")
    delete_staged(pivot_pairs, candidates, sketches, members)
    return labels


def _find_shared_buckets(buckets: DataFrame) -> StagedTable:
    """Pair each bucket's smallest id, its ``pivot``, with every other member of the bucket."""
    id_bounds = buckets.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    shared_buckets = materialize(id_bounds.filter("pivot < last").drop("last"))
    members = materialize(
        buckets.join(as_lookup_table(shared_buckets), "bucket")
        .filter("pivot < id")
        .distinct()
    )
    delete_staged(shared_buckets)
    return members


def _prefilter_candidate_pairs(
    candidate_pairs: DataFrame, similarity: Similarity
) -> StagedTable:
    """Drop the candidate pairs whose sketches rule out a match.

    The filter is pushed into the upstream join condition, so the join emits only pairs that pass.
    """
    pivot_sketch = col("pivot_sketch")
    sketch = col("sketch")
    filtered_pairs = candidate_pairs.filter(similarity.may_link(pivot_sketch, sketch))
    return materialize(
        filtered_pairs.select(
            "pivot", "id", (pivot_sketch[0] + sketch[0]).alias("sizes")
        ).distinct()
    )


def _add_links(
    labels: StagedTable | None,
    pairs: StagedTable,
    texts: DataFrame,
    similarity: Similarity,
) -> StagedTable:
    """Verify ``pairs`` against their full texts and merge the components of those that match."""
    if labels and not pairs.row_count:
        delete_staged(pairs)
        return labels
    # Join on pivot last: pivots are the hot keys, and skew is then split by the actual row size.
    pairs_with_text = texts.join(as_lookup_table(pairs), "id").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    new_edges = similarity.links(pairs_with_text).select(
        *canonical_edge(col("pivot"), col("id"))
    )
    edges = materialize(new_edges.unionByName(labels.rows) if labels else new_edges)
    n_existing_edges = labels.row_count if labels else 0
    delete_staged(pairs, labels)
    return connected_components(edges) if edges.row_count > n_existing_edges else edges


def _find_unresolved_buckets(
    pending: DataFrame, labels: StagedTable, iteration: int
) -> StagedTable | None:
    """Return the members of buckets spanning multiple components, flagging this iteration's pivots.

    If few members are outside a bucket's largest component, they all become pivots, which resolves
    the bucket. A ``crowded`` bucket has too many for that and samples its pivots at random. A
    ``huge`` bucket has too many for the next iteration as well.
    """
    members = with_component(pending, as_lookup_table(labels), "id", "component")
    buckets = materialize(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            max_by("component", "count").alias("main"),
        )
        .filter("outsiders > 0")
    )
    pivot_budget = PIVOT_GROWTH**iteration
    exceeds_budget = col("outsiders") > pivot_budget
    # A text gets the same random value in all its buckets, so they mostly generate the same pairs.
    random_value = shiftrightunsigned(xxhash64("id", lit(iteration)), 11) * 2.0**-53
    is_pivot = when(
        exceeds_budget, random_value * col("size") < pivot_budget
    ).otherwise(expr("component != main"))
    flagged_members = members.join(as_lookup_table(buckets), "bucket").select(
        "bucket",
        "id",
        "component",
        exceeds_budget.alias("crowded"),
        (col("outsiders") > pivot_budget * PIVOT_GROWTH).alias("huge"),
        is_pivot.alias("is_pivot"),
        ceil(least("outsiders", lit(pivot_budget)) / TILE_SIDE).alias("tile_rows"),
        ceil(col("size") / TILE_SIDE).alias("tile_columns"),
    )
    metrics = {name: count_if(name) for name in ("crowded", "huge")}
    staged_members = (
        materialize(flagged_members, **metrics) if buckets.row_count else None
    )
    delete_staged(buckets)
    return staged_members


def _find_unlinkable_members(
    members: DataFrame, labels: StagedTable, texts: DataFrame, similarity: Similarity
) -> StagedTable:
    """Return the ids that share too few shingles with all other components combined to match."""
    shingles = materialize_semi_join(texts, members, similarity.shingles)
    by_shingle = with_component(
        shingles.rows, as_lookup_table(labels), "id", "component"
    ).groupBy("shingle")
    flagged_shingles = by_shingle.agg(
        (F.min("component") < F.max("component")).alias("shared")
    )
    shared_shingles = materialize(flagged_shingles.filter("shared"))
    below_threshold = 100 * F.count("shared") < similarity.threshold_percent * F.count(
        "*"
    )
    by_id = shingles.rows.join(
        as_lookup_table(shared_shingles), "shingle", "left"
    ).groupBy("id")
    unlinkable = materialize(
        by_id.agg(below_threshold.alias("alone")).filter("alone").select("id")
    )
    delete_staged(shingles, shared_shingles)
    return unlinkable


def _meetings(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Generate candidate pairs of each pivot with the members of other components in its bucket."""
    members = members.join(sketches, "id")

    def assign_tile(tile_count_col: str) -> Column:
        return pmod(xxhash64("id"), col(tile_count_col))

    def explode_tiles(tile_count_col: str) -> Column:
        return explode(sequence(lit(0), col(tile_count_col) - 1))

    pivots = members.filter("is_pivot").select(
        "bucket",
        assign_tile("tile_rows").alias("tile_row"),
        explode_tiles("tile_columns").alias("tile_column"),
        col("id").alias("pivot"),
        col("component").alias("pivot_component"),
        col("sketch").alias("pivot_sketch"),
    )
    tiled_members = members.select(
        "*",
        explode_tiles("tile_rows").alias("tile_row"),
        assign_tile("tile_columns").alias("tile_column"),
    )
    pairs = tiled_members.join(
        pivots.hint("merge"), ["bucket", "tile_row", "tile_column"]
    )
    return pairs.filter("component != pivot_component AND (NOT is_pivot OR pivot < id)")
