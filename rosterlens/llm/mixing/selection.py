"""Sample and repeat whole documents so that each source reaches its target weight.

A document may belong to several sources. Spark sums document sizes per membership pattern, and a
min-cost flow over this small aggregate allocates each pattern to its sources. Spark then converts
the allocations to hash ranges, ordering each pattern's documents by a seeded hash. Documents are
selected by hash range within their existing partitions, so no text is shuffled.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from rosterlens.functions.names import verbatim
from rosterlens.llm.common.columns import unique_column_name
from rosterlens.llm.common.offsets import choose_bucket_count, with_cumulative_offset
from rosterlens.llm.common.steps import (
    delete_staged,
    as_lookup_table,
    with_join_hint,
    materialize,
)
from rosterlens.llm.mixing.flow import (
    Pattern,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from rosterlens.runtime.scratch import StagedTable
from rosterlens.runtime.summaries import create_local_table

SourceName = str | None
Weights = (
    Mapping[SourceName, float]
    | Callable[[Sequence[SourceName]], Mapping[SourceName, float]]
)

_SOURCES_SCHEMA = "source string, source_size long, target double, routed long"
_SEGMENTS_SCHEMA = "pattern string, lanes long, stretches array<struct<source: string, start: long, end: long>>"


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` to sources in name order, cycling through the weights as needed."""
    return lambda sources: dict(zip(sources, cycle(weights)))


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a data mix.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the source
    names, sorted by code point with null last. The total target size is ``budget`` times the corpus
    size. No document is sampled more than ``max_epochs`` times. The flow network has one node per
    membership pattern, and planning fails if there are more than ``max_patterns`` patterns.
    """

    weights: Weights
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    max_patterns: int = 1_000_000

    def draw(self) -> Column:
        return xxhash64(lit(f"mix {self.seed}"), col("doc_id").cast("long"))


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``sources`` has one row per ``source``, with its ``source_size``, ``target`` and allocated
    amount (``routed``). An allocation falls short only if sources compete for the same documents.
    """

    recipe: MixSettings
    sources: DataFrame
    ranges: StagedTable

    def assign(self, docs: DataFrame, sources: Column, has_size: Column) -> DataFrame:
        """Add ``taken_for``, an array with the source assigned to each sampled copy of a document."""
        pattern_col = unique_column_name(docs, "pattern")
        ranges_col = unique_column_name(docs, "ranges")
        lookup_df = as_lookup_table(
            self.ranges, self.ranges.metrics["bytes"] or 0
        ).toDF(pattern_col, ranges_col)
        matching_ranges = F.filter(
            ranges_col, lambda span: self.recipe.draw().between(span.first, span.last)
        )
        assigned_sources = coalesce(
            when(has_size, matching_ranges.source), array().cast("array<string>")
        )
        joined_df = docs.join(
            lookup_df, _source_pattern_key(sources) == col(pattern_col), "left"
        )
        return joined_df.withColumn("taken_for", assigned_sources).drop(
            pattern_col, ranges_col
        )

    def sample(self, docs: DataFrame, sources: Column, has_size: Column) -> DataFrame:
        """Return each row of ``docs``, unchanged, once for every time it is sampled."""
        packed_df = docs.select(
            "doc_id",
            sources.alias("sources"),
            has_size.alias("has_size"),
            struct(*map(verbatim, docs.columns)).alias("row"),
        )
        assigned_df = self.assign(packed_df, col("sources"), col("has_size"))
        return assigned_df.select("row", explode("taken_for")).select("row.*")


def plan_mix(
    docs: DataFrame, settings: MixSettings, sources: Column, size: Column
) -> MixPlan:
    """Build a sampling plan from each document's ``sources`` array and ``size`` (in any unit).

    Targets are proportional to the weights and capped at ``max_epochs`` times the source size, with
    the excess redistributed to other sources. All documents in a pattern are used once before any
    is repeated. Each allocation is accurate to half a document at either boundary. Sampling order
    depends only on the seed and the document IDs.

    Null is treated as a regular source, and a source without a weight gets no allocation. Documents
    with no sources, or with a null or zero size, are never sampled. Duplicate rows all count towards
    the size and are selected or dropped together. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    doc_size = greatest(size.cast("long"), lit(0))
    grouped = docs.groupBy(
        _source_pattern_key(sources).alias("pattern"), settings.draw().alias("draw")
    )
    doc_sizes = materialize(grouped.agg(F.sum(doc_size).alias("size")).dropna())
    totals_df = doc_sizes.rows.groupBy("pattern").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    pattern_totals = sorted(totals_df.take(settings.max_patterns + 1))
    if len(pattern_totals) > settings.max_patterns:
        raise ValueError(
            f"The sources form more than {settings.max_patterns:,} patterns"
        )

    capacities = {tuple(json.loads(row.pattern)): row.size for row in pattern_totals}
    sizes, targets = _compute_targets(capacities, settings)
    flows = solve_min_cost_flow(
        capacities, {name: round(targets[name]) for name in sizes}, settings.max_epochs
    )

    segments = [
        (
            row.pattern,
            choose_bucket_count(row.n),
            list(_allocate_segments(flow, row.size)),
        )
        for row, flow in zip(pattern_totals, flows.values(), strict=True)
    ]
    ranges = _compute_hash_ranges(doc_sizes.rows, segments)
    delete_staged(doc_sizes)

    allocated = Counter()
    for flow in flows.values():
        allocated.update(flow)
    summary = [(name, sizes[name], targets[name], allocated[name]) for name in sizes]
    summary_df = create_local_table(spark, summary, _SOURCES_SCHEMA)
    return MixPlan(
        settings,
        with_join_hint(summary_df, len(summary), len(json.dumps(list(sizes)))),
        ranges,
    )


def _source_pattern_key(sources: Column) -> Column:
    return to_json(sort_array(array_distinct(sources.cast("array<string>"))))


def _compute_targets(
    capacities: Mapping[Pattern, int], settings: MixSettings
) -> tuple[Counter, dict]:
    sizes = Counter()
    for pattern, capacity in capacities.items():
        sizes.update(dict.fromkeys(pattern, capacity))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = (
        settings.weights(names) if callable(settings.weights) else settings.weights
    )
    total = settings.budget * sum(
        size for pattern, size in capacities.items() if pattern
    )
    caps = {name: settings.max_epochs * sizes[name] for name in names}
    return sizes, allocate_capped_shares(
        total, {name: weights.get(name, 0) for name in names}, caps
    )


def _allocate_segments(flow: Mapping[SourceName, int], capacity: int) -> Iterator[dict]:
    """Yield consecutive offset ranges for the source allocations, wrapping at ``capacity``."""
    start = 0
    for source, amount in flow.items():
        while amount:
            length = min(amount, capacity - start)
            yield {"source": source, "start": start, "end": start + length}
            start = (start + length) % capacity
            amount = amount - length


def _compute_hash_ranges(doc_sizes_df: DataFrame, segments: list[tuple]) -> StagedTable:
    """Compute, per pattern, the hash range of the documents whose midpoint is in each segment."""
    segments_df = create_local_table(
        doc_sizes_df.sparkSession, segments, _SEGMENTS_SCHEMA
    )
    offsets_df = with_cumulative_offset(
        doc_sizes_df.filter("size > 0").join(
            with_join_hint(segments_df, 0, 2 * len(json.dumps(segments))), "pattern"
        ),
        "offset",
        group="pattern",
        draw=col("draw"),
        lanes=col("lanes"),
        weight=col("size"),
    )
    ranges_df = (
        offsets_df.select("*", posexplode("stretches").alias("number", "stretch"))
        .filter(
            "offset + size div 2 >= stretch.start AND offset + size div 2 < stretch.end"
        )
        .groupBy("pattern", "number", "stretch.source")
        .agg(F.min("draw").alias("first"), F.max("draw").alias("last"))
        .groupBy("pattern")
        .agg(sort_array(collect_list(struct("number", "source", "first", "last"))))
        .toDF("pattern", "ranges")
    )
    return materialize(ranges_df, bytes=F.sum(octet_length(to_json(struct("*")))))
