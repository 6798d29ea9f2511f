"""Row and key deduplication. Duplicates are partially reduced first to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from rosterlens.functions.names import verbatim

_NUM_SALTS = 256


def count_occurrences(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count, treating nulls as equal."""
    return df.groupBy(*map(verbatim, df.columns)).agg(count("*").alias(name))


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return one row per key with the latest ``timestamp_col``; nulls are treated as oldest.

    Spark applies the rank limit in each map task, so each task shuffles only one row per key.
    """
    window = Window.partitionBy(*key_cols).orderBy(desc_nulls_last(timestamp_col))
    return (
        df.withColumn("_age", row_number().over(window)).filter("_age = 1").drop("_age")
    )


def filter_newer_versions(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Return the latest incoming row per key, unless ``existing_df`` has one at least as recent."""
    existing_timestamps = existing_df.select(
        *key_cols, col(timestamp_col).alias("_stored_stamp")
    )
    joined_df = get_latest_per_key(incoming_df, key_cols, timestamp_col).join(
        existing_timestamps, list(key_cols), "left"
    )
    return joined_df.filter(f"({timestamp_col} <= _stored_stamp) IS NOT TRUE").drop(
        "_stored_stamp"
    )


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key in a stream, regardless of how late duplicates arrive.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. Deduplicating by
    key and salt first spreads that load and leaves at most one row per salt for the final step.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id() % _NUM_SALTS)
    return (
        salted_df.dropDuplicates([*key_cols, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_cols))
    )
