"""Contingency tables and the chi-square test of independence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from rosterlens.functions.significance import SIGNIFICANCE_LEVEL, chi_square_tail
from rosterlens.runtime.summaries import coalesce_if_small, materialize
from rosterlens.sources.schemas import normalise_column_names


def crosstab(
    df: DataFrame, row_dim: str, col_dim: str, values: Sequence[str]
) -> DataFrame:
    """Cross-tabulate ``row_dim`` against the listed ``values`` of ``col_dim``.

    Also adds ``other`` and ``total`` counts. Rows with a null in either dimension are excluded.
    """
    category = col(col_dim)
    value_counts = [
        count_if(category == value).alias(name)
        for value, name in zip(values, normalise_column_names(values), strict=True)
    ]
    other_count = count_if(~category.isin(list(values))).alias("other")
    valid_df = df.dropna(subset=[row_dim, col_dim])
    return valid_df.groupBy(row_dim).agg(
        *value_counts, other_count, count("*").alias("total")
    )


def with_independence_test(
    counts_df: DataFrame, row_dim: str, col_dim: str
) -> DataFrame:
    """Return every contingency table cell, including empty ones, with Pearson's chi-square test.

    ``counts_df`` holds an ``observed`` count for each (``row_dim``, ``col_dim``) pair in the data.
    Each cell gets ``expected`` and the table-level ``chi2``, ``degrees_of_freedom``, ``p_value``
    and ``significant``. Yates' correction is applied with one degree of freedom. With zero degrees
    of freedom, ``chi2`` and ``p_value`` are null.
    """
    observed_df = materialize(counts_df)
    cells_df = _build_full_grid(observed_df, row_dim, col_dim)
    observed = col("observed")
    expected = col("expected")
    dof = (count_distinct(row_dim) - 1) * (count_distinct(col_dim) - 1)
    summary = (
        coalesce_if_small(observed_df)
        .agg(F.sum(observed).alias("total"), dof.alias("degrees"))
        .first()
    )
    cells_df = cells_df.withColumn(
        "expected", col("margins") / lit(summary.total)
    ).drop("margins")

    correction = 0.5 if summary.degrees == 1 else 0.0
    deviation = greatest(F.abs(observed - expected) - correction, lit(0.0))
    chi2 = (
        cells_df.agg(F.sum(deviation * deviation / expected)).first()[0]
        if summary.degrees
        else None
    )
    return (
        cells_df.withColumn("chi2", lit(chi2).cast("double"))
        .withColumn("degrees_of_freedom", lit(summary.degrees).cast("int"))
        .withColumn("p_value", chi_square_tail("chi2", "degrees_of_freedom"))
        .withColumn("significant", expr(f"(p_value < {SIGNIFICANCE_LEVEL}) IS TRUE"))
    )


def _build_full_grid(observed_df: DataFrame, row_dim: str, col_dim: str) -> DataFrame:
    """Cross join both dimensions, with the product of each cell's marginal totals as ``margins``.

    For large inputs, the join is salted to spread it across partitions.
    """
    num_partitions = int(
        observed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = 1 if observed_df.isLocal() else num_partitions
    row_totals_df, col_totals_df = (
        coalesce_if_small(observed_df)
        .groupBy(dim)
        .agg(F.sum("observed").cast("double").alias(f"_{dim}_total"))
        for dim in (row_dim, col_dim)
    )
    grid_df = row_totals_df.withColumn(
        "_strip", pmod(F.hash(row_dim), lit(num_buckets))
    ).join(
        col_totals_df.withColumn(
            "_strip", explode(sequence(lit(0), lit(num_buckets - 1)))
        ),
        "_strip",
    )
    return grid_df.join(
        broadcast(observed_df) if observed_df.isLocal() else observed_df,
        [row_dim, col_dim],
        "left",
    ).select(
        row_dim,
        col_dim,
        zeroifnull("observed").alias("observed"),
        (col(f"_{row_dim}_total") * col(f"_{col_dim}_total")).alias("margins"),
    )
