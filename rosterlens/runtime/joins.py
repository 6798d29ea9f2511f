"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from rosterlens.functions.names import quoted
from rosterlens.runtime.limits import max_group_rows

# Spark scans a literal array linearly, which is faster than a hash join only for short arrays.
_MAX_INLINED_GROUPS = 32

# Hot keys are tracked by hash bucket, which bounds the list size for any number of hot keys.
_HASH_BUCKETS = 2**20
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 4
_STREAMING_SALTS = 32


def join_group_stats(
    rows: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add group statistics from a materialized summary to each row; unmatched rows get nulls.

    Without keys, the summary is a single-row global aggregate. That row, or a few groups with a
    single key column, is inlined as literals, which unlike a join cost nothing when unused.
    """
    if not by or (len(by) == 1 and summary.isLocal()):
        groups = summary.take(_MAX_INLINED_GROUPS + 1)
        if len(groups) <= _MAX_INLINED_GROUPS:
            return rows.withColumns(_to_literal_lookups(groups, summary.schema, *by))
    output_columns = dict.fromkeys([*rows.columns, *summary.columns])
    return join_lookup(rows, summary, by).selectExpr(*map(quoted, output_columns))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a materialized summary: by broadcast if it is local, otherwise by shuffle.

    A stream cannot be sampled for hot keys, so its shuffle join salts every key, with fewer salts.
    """
    if lookup.isLocal():
        return rows.join(broadcast(lookup), list(keys), how)
    if rows.isStreaming:
        rows, lookup = (
            df.withColumn("_salts", lit(_STREAMING_SALTS)) for df in (rows, lookup)
        )
        # Force a sort-merge join: Spark would broadcast based on the size before salt replication.
        return _join_salted(rows, lookup.hint("merge"), keys, how)
    return join_skewed(rows, lookup, keys, how)


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a table of any size that has few rows per key (inner, left, semi or anti).

    Each hot key, including the null key, is salted across as many tasks as it needs, and only the
    lookup rows in those keys' hash buckets are replicated. Hot keys are detected from ``counts``,
    a table of keys and their estimated ``_rows``, or from a sample if it is omitted. Detection
    affects only partitioning, never the join result.
    """
    # Equal keys have the same hash only if they have the same type on both sides.
    cast_keys = [
        col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in keys
    ]
    bucket = pmod(xxhash64(*cast_keys), lit(_HASH_BUCKETS))
    hot_buckets = _find_hot_buckets(
        _sampled_counts(rows, keys) if counts is None else counts, bucket
    )
    if hot_buckets is None:
        return rows.join(lookup, list(keys), how)

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(broadcast(hot_buckets), bucket == col("_slot"), "left").drop(
            "_slot"
        )

    return _join_salted(add_salt_count(rows), add_salt_count(lookup), keys, how)


def _join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` plus a salt: the input partition ID modulo ``_salts`` (1 if null).

    Using the partition ID spreads even identical rows and keeps the salt stable on task retries.
    """
    salt_count = coalesce("_salts", lit(1))
    salted = rows.withColumn("_salt", spark_partition_id() % salt_count).drop("_salts")
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    ).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _to_literal_lookups(
    groups: Sequence[Row], schema: StructType, key: str | None = None
) -> dict[str, Column]:
    def to_literal_array(name: str) -> Column:
        values = [group[name] for group in groups]
        return lit(values).cast(f"array<{schema[name].dataType.simpleString()}>")

    index = (
        (array_position(to_literal_array(key), col(key)) - 1).cast("int") if key else 0
    )
    return {
        name: get(to_literal_array(name), index) for name in schema.names if name != key
    }


def _sampled_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / max_group_rows(rows.sparkSession))
    sample = rows.select(*keys).sample(fraction=fraction, seed=0)
    return sample.groupBy(*keys).agg((count("*") / fraction).alias("_rows"))


def _find_hot_buckets(counts: DataFrame, slot: Column) -> DataFrame | None:
    """Return hash buckets and salt counts for keys estimated above ``max_group_rows``, or None."""
    spark = counts.sparkSession
    limit = max_group_rows(spark)
    max_salts = _SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    salt_count = least(ceil(F.sum("_rows") / limit), lit(max_salts))
    hot_buckets = (
        counts.filter(col("_rows") > limit)
        .groupBy(slot.alias("_slot"))
        .agg(salt_count.cast("int").alias("_salts"))
    )
    arrow_table = hot_buckets.toArrow()
    return (
        spark.createDataFrame(arrow_table, hot_buckets.schema)
        if arrow_table.num_rows
        else None
    )
