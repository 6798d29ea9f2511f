"""Numeric column profiling, for validating features before use."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
)

from rosterlens.functions.names import verbatim
from rosterlens.sources.schemas import require_columns


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile the given columns in a single pass.

    Returns one row per column with its data type, null count and percentage, mean, sample standard
    deviation, minimum and maximum.
    """
    require_columns(df, columns)
    dtypes = dict(df.dtypes)

    def build_profile_struct(name: str) -> Column:
        value = verbatim(name).cast("double")
        null_count = count("*") - count(value)
        return struct(
            lit(name).alias("feature_name"),
            lit(dtypes[name]).alias("dtype"),
            null_count.alias("null_count"),
            bround(try_divide(100 * null_count, count("*")), 2).alias("null_pct"),
            bround(try_divide(F.sum(value), count(value)), 4).alias("mean"),
            bround(stddev_samp(value), 4).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(build_profile_struct, columns)).alias("profiles")).select(
        inline("profiles")
    )
