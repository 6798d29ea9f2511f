"""Size-aware helpers for summary tables, which have one row per group and are usually small."""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlens.runtime.limits import max_lookup_rows
from rosterlens.runtime.scratch import stage


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize(summary: DataFrame) -> DataFrame:
    """Eagerly compute a summary table so that reusing it does not rescan the input.

    A result with at most ``max_lookup_rows`` rows is kept in driver memory, and its ``isLocal()``
    returns True. A larger result is staged as a scratch table on the cluster.
    """
    if summary.isLocal():
        return summary
    limit = max_lookup_rows(summary.sparkSession)
    head = summary.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return stage(summary).rows
    return summary.sparkSession.createDataFrame(head, summary.schema)


def coalesce_if_small(summary: DataFrame) -> DataFrame:
    """Coalesce a materialized summary to one partition if it is local, to avoid later shuffles."""
    return summary.coalesce(1) if summary.isLocal() else summary


def with_row_number(
    summary: DataFrame, partition_by: str, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number per group of a materialized summary.

    Expects few groups and an ordering without ties. A large summary is range-partitioned, and each
    range's row numbers are offset by the group's row count in the preceding ranges.
    """
    if summary.isLocal():
        window = Window.partitionBy(partition_by).orderBy(*order_by)
        return coalesce_if_small(summary).withColumn(name, F.row_number().over(window))
    partitioned = summary.repartitionByRange(partition_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    staged = stage(partitioned).rows
    keys = [partition_by, "_range"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(partition_by).orderBy("_range")
    ) - col("count")
    offsets = (
        staged.groupBy(keys)
        .count()
        .select(*keys, preceding_count.cast("int").alias("_before"))
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy(keys).orderBy(*order_by)
    )
    return staged.join(offsets, keys).select(*summary.columns, row_number.alias(name))


def iter_sorted_rows(
    summary: DataFrame, order_by: str, condition: Column | None = None
) -> Iterator[Row]:
    """Iterate over a materialized summary's rows, sorted by a non-null column.

    A large summary is fetched one partition at a time.
    """
    filtered = summary if condition is None else summary.where(condition)
    if summary.isLocal():
        return iter(sorted(filtered.collect(), key=lambda row: row[order_by]))
    return filtered.orderBy(order_by).toLocalIterator()
