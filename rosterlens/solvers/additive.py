"""Least-squares fitting of additive models with an intercept and two categorical factors.

The fit depends only on the record count and target sum in each cell (combination of categories).
A Spark aggregation eliminates the high-cardinality factor from the normal equations. NumPy then
solves one equation per category of the low-cardinality factor, regardless of the other's size.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from rosterlens.runtime.joins import join_group_stats, join_lookup
from rosterlens.runtime.summaries import coalesce_if_small, materialize
from rosterlens.runtime.workers import share_package_with_workers


def fit_cells(
    cells: DataFrame,
    group_keys: Sequence[str],
    factors: Sequence[str],
    count_column: str,
    sum_columns: Mapping[str, str],
) -> DataFrame:
    """Fit one model per ``group_keys`` group and add the fitted values to each cell.

    ``count_column`` holds each cell's record count, and ``sum_columns`` maps each output column to
    the column holding its target sum. One or two factors are supported; a null category is treated
    as the model's first category in code-point order. The ``varies`` column indicates whether any
    factor of the model has at least two categories.
    """
    labeled_cells = _with_factor_roles(
        coalesce_if_small(materialize(cells)), group_keys, factors
    )
    effects = materialize(
        _solve_low_cardinality_effects(
            labeled_cells, group_keys, count_column, sum_columns
        )
    )

    stratum_window = Window.partitionBy(*group_keys, "_many")
    fitted = {}
    for name, target in sum_columns.items():
        effect = zeroifnull(name)
        residual_sum = F.sum(col(target) - col(count_column) * effect).over(
            stratum_window
        )
        fitted[name] = effect + residual_sum / F.sum(count_column).over(stratum_window)
    joined = join_lookup(labeled_cells, effects, [*group_keys, "_few"])
    return joined.withColumns(fitted).select(*cells.columns, *sum_columns, "varies")


def _with_factor_roles(
    cells: DataFrame, group_keys: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Add each model's low-cardinality factor as ``_few`` and its other factor as ``_many``."""
    factor_a, factor_b, *_ = [*(col(name).cast("string") for name in factors), lit("")]
    varies = (F.min(factor_a) < F.max(factor_a)) | (F.min(factor_b) < F.max(factor_b))
    factor_stats = cells.groupBy(*group_keys).agg(
        F.min(factor_a).alias("_first"),
        F.min(factor_b).alias("_other_first"),
        (approx_count_distinct(factor_a) > approx_count_distinct(factor_b)).alias(
            "_swap"
        ),
        varies.eqNullSafe(True).alias("varies"),
    )
    factor_a = coalesce(factor_a, "_first", lit(""))
    factor_b = coalesce(factor_b, "_other_first", lit(""))
    roles = {
        "_few": when(col("_swap"), factor_b).otherwise(factor_a),
        "_many": when(col("_swap"), factor_a).otherwise(factor_b),
    }
    return join_group_stats(cells, materialize(factor_stats), group_keys).withColumns(
        roles
    )


def _solve_low_cardinality_effects(
    labeled_cells: DataFrame,
    group_keys: Sequence[str],
    count_column: str,
    sum_columns: Mapping[str, str],
) -> DataFrame:
    """Solve for the ``_few`` effects using pairwise comparisons within each ``_many`` category."""
    cell = struct(
        "_few", col(count_column).cast("double").alias("n"), *sum_columns.values()
    )
    strata = labeled_cells.groupBy(*group_keys, "_many").agg(
        collect_list(cell).alias("cells"), F.sum(count_column).alias("n")
    )
    differences = [
        expr(f"sum((a.{target} * b.n - b.{target} * a.n) / n) AS {name}")
        for name, target in sum_columns.items()
    ]
    comparisons = (
        strata.withColumn("a", explode("cells"))
        .withColumn("b", explode("cells"))
        .filter("a._few != b._few")
        .groupBy(*group_keys, col("a._few"), col("b._few").alias("other"))
        .agg(expr("sum(a.n * b.n / n) AS weight"), *differences)
    )
    systems = comparisons.groupBy(*group_keys).agg(
        collect_list(struct("*")).alias("comparisons")
    )
    schema = comparisons.select(*group_keys, "_few", *sum_columns).schema.toNullable()
    share_package_with_workers()
    return systems.mapInArrow(
        partial(_solve_systems, [*group_keys, "_few"], list(sum_columns)), schema
    )


def _solve_systems(
    keys: list[str], targets: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Solve the reduced normal equations for every model in each Arrow batch.

    Each system is singular, but all of its solutions give the same fitted values.
    """
    for batch in batches:
        comparisons = pa.RecordBatch.from_struct_array(batch["comparisons"].flatten())
        labels = comparisons["_few"].unique()
        left_codes, right_codes = (
            pc.index_in(comparisons[side], labels).to_numpy()
            for side in ("_few", "other")
        )
        weights, *target_arrays = (
            comparisons[name].to_numpy() for name in ("weight", *targets)
        )
        differences = np.column_stack(target_arrays)
        effects = np.zeros_like(differences)
        output_mask = np.zeros(len(comparisons), bool)

        end_offsets = np.cumsum(batch["comparisons"].value_lengths())
        for start, end in pairwise(np.unique([0, *end_offsets])):
            model_slice = slice(start, end)
            codes, first_indices, row_indices = np.unique(
                left_codes[model_slice], return_index=True, return_inverse=True
            )
            weight_matrix = np.zeros((len(codes),) * 2)
            rhs = np.zeros((len(codes), len(targets)))
            weight_matrix[
                row_indices, np.searchsorted(codes, right_codes[model_slice])
            ] = weights[model_slice]
            np.add.at(rhs, row_indices, differences[model_slice])
            laplacian = np.diag(weight_matrix.sum(axis=1)) - weight_matrix
            effects[start + first_indices] = np.linalg.lstsq(
                laplacian, rhs, rcond=1e-13
            )[0]
            output_mask[start + first_indices] = True

        result_batch = pa.record_batch(
            [*comparisons.select(keys).columns, *effects.T], [*keys, *targets]
        )
        yield result_batch.filter(output_mask)
