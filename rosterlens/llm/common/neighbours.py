"""Co-locate each row with its predecessor and successor in key order, using one shuffle."""

import json
from bisect import bisect_left, bisect_right
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    struct,
    when,
)

from rosterlens.functions.bands import binary_search_index

_SAMPLED_KEYS_PER_BLOCK = 32


def range_partition_with_overlap(
    df: DataFrame, key: str, run: str | None = None
) -> DataFrame:
    """Range-partition ``df`` by a non-null key into one sorted block per shuffle partition.

    Each block also gets overlap rows: copies of the rows just before and after its range, so both
    neighbours of every row are available locally. The order wraps around: the first row follows
    the last. Adds two columns: ``block``, and ``guest``, which is -1 for the preceding overlap row,
    1 for the following one and 0 otherwise. Each partition is sorted by ``guest`` and the key.

    ``run`` names a non-null column that is non-decreasing in key order. A run of equal values may
    span many blocks, and each of them gets the rows before and after the whole run as its overlap.

    Key sampling determines only the block boundaries, never which rows are neighbours.
    """
    run = run or key
    key_type = df.schema[key].dataType.simpleString()
    segments = _collect_block_bounds(
        df.select(col(key).alias("key"), col(run).alias("run"))
    )
    blocks = [list(block) for _, block in groupby(segments, attrgetter("cut"))]
    lower_bounds = [block[0].first for block in blocks]

    # For each block, the keys to replicate as overlap rows and their destinations.
    replicas_by_block = [[] for _ in blocks]
    for block_id, block in enumerate(blocks):
        prev_idx = (
            bisect_left(segments, block[0].first_run, key=attrgetter("last_run")) - 1
        )
        next_idx = bisect_right(
            segments, block[-1].last_run, key=attrgetter("first_run")
        ) % len(segments)
        for side, boundary_key in (
            (-1, segments[prev_idx].last),
            (1, segments[next_idx].first),
        ):
            target = {"block": block_id, "guest": side}
            replicas_by_block[bisect_right(lower_bounds, boundary_key) - 1].append(
                {"key": boundary_key, "seat": target}
            )

    schema = (
        f"array<array<struct<key: {key_type}, seat: struct<block: int, guest: int>>>>"
    )
    replicas = get(from_json(lit(json.dumps(replicas_by_block)), schema), "home")
    replica_targets = F.filter(replicas, lambda replica: replica.key == col(key)).seat
    primary_target = struct(col("home").alias("block"), lit(0).alias("guest"))
    num_blocks = max(len(blocks), 1)
    return (
        df.withColumn(
            "home",
            binary_search_index(
                _array_literal(df, key, lower_bounds), num_blocks, col(key)
            ),
        )
        .select(*df.columns, inline(concat(array(primary_target), replica_targets)))
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions("block", "guest", run, key)
    )


def _collect_block_bounds(keys_df: DataFrame) -> list[Row]:
    """Collect each block's segment bounds in order. A run at a split point gets its own segment."""
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(
        1.0, num_partitions * _SAMPLED_KEYS_PER_BLOCK / max(keys_df.count(), 1)
    )
    splits = sorted(keys_df.sample(fraction=fraction, seed=0).collect())[
        ::_SAMPLED_KEYS_PER_BLOCK
    ]
    split_keys, split_runs = (
        _array_literal(keys_df, name, [row[name] for row in splits])
        for name in keys_df.columns
    )

    run, split_idx = col("run"), col("cut")
    lower_run = get(split_runs, split_idx)
    upper_run = get(split_runs, split_idx + 1)
    segment = (
        when(run < lower_run, 0)
        .when(run == lower_run, 1)
        .when(run == upper_run, 3)
        .otherwise(2)
    )
    bounds_df = (
        keys_df.withColumn(
            "cut", binary_search_index(split_keys, len(splits), col("key"))
        )
        .groupBy(split_idx, segment.alias("part"))
        .agg(
            F.min("key").alias("first"),
            F.max("key").alias("last"),
            F.min(run).alias("first_run"),
            F.max(run).alias("last_run"),
        )
    )
    return sorted(bounds_df.collect())


def _array_literal(df: DataFrame, column: str, values: list) -> Column:
    return lit(values).cast(f"array<{df.schema[column].dataType.simpleString()}>")
