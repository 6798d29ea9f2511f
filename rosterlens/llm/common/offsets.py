"""Running totals within groups of any size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from rosterlens.llm.common.columns import unique_column_name


def choose_bucket_count(group_size: int) -> int:
    """Return about sqrt(``group_size``), to balance both levels of ``with_cumulative_offset``."""
    return max(1, math.isqrt(group_size))


def with_cumulative_offset(
    df: DataFrame, name: str, *, group: str, draw: Column, lanes: Column, weight: Column
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each group, ordered by ``draw``.

    ``draw`` is a uniform 64-bit hash. Its range is split into ``lanes`` equal buckets; this count
    must be constant within a group. Rows are summed within each bucket, and bucket totals within
    the group, so no task ever sorts a whole group. ``df`` is scanned twice.
    """
    bucket_col = unique_column_name(df, "lane")
    offset_col = unique_column_name(df, "before")
    hash_prefix = shiftright(draw, 32) + 2**31
    df = df.withColumn(bucket_col, shiftright(hash_prefix * lanes, 32))

    totals_df = df.groupBy(group, bucket_col).agg(F.sum(weight).alias(offset_col))
    offsets_df = totals_df.withColumn(
        offset_col, _sum_preceding(col(offset_col), [group], col(bucket_col))
    )
    return (
        df.join(offsets_df.hint("merge"), [group, bucket_col])
        .withColumn(
            name, col(offset_col) + _sum_preceding(weight, [group, bucket_col], draw)
        )
        .drop(bucket_col, offset_col)
    )


def _sum_preceding(weight: Column, partition_by: list[str], order_by: Column) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight
