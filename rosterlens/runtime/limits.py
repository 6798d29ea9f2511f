"""Row-count thresholds for splitting large groups and broadcasting summaries.

These are Spark settings, so they can be tuned per cluster with ``--conf``. They never affect results.
"""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.rosterlens.maxGroupRows"
MAX_LOOKUP_ROWS = "spark.rosterlens.maxLookupRows"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task may sort or join; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_lookup_rows(spark: SparkSession) -> int:
    """Return the maximum row count for a summary table to be held in memory and broadcast."""
    return int(spark.conf.get(MAX_LOOKUP_ROWS, "100000"))
