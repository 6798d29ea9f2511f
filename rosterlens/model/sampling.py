"""Stratified splits, folds and class weights.

Assigning row numbers per class would sort half the table in a single task. Instead, these functions
find the few boundary values for each class, then assign rows to splits without a shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    when,
)

from rosterlens.config import ModelSettings
from rosterlens.functions.draws import DeterministicRandom
from rosterlens.functions.numbers import ColumnOrName, as_column, flag, total
from rosterlens.operators.attrition import LABELLED_PREDICATE
from rosterlens.operators.ranks import values_at_ranks
from rosterlens.runtime.limits import max_group_rows

# Keeps each bin no wider than the widest bin the rank search would choose for a hash value.
_UNIFORM_BINS = 1024


class _SplitSpec(NamedTuple):
    """Split boundaries for a class sorted by ``order``. Each rank in ``starts`` begins a new split.

    ``shares`` holds the cumulative fraction of the class before each boundary.
    """

    order: Column
    starts: Sequence[str]
    shares: Sequence[float]


def stratified_split(
    cases: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    key: Sequence[str] = ("employee_id",),
) -> DataFrame:
    """Return the labelled rows with a ``split`` column: 'test' if ``is_held_out``, else 'train'."""
    split = when(is_held_out(cases, test_size, seed, key), "test").otherwise("train")
    return cases.filter(LABELLED_PREDICATE).withColumn("split", split)


def is_held_out(
    cases: DataFrame, test_size: float, seed: int, key: Sequence[str]
) -> Column:
    """Return a predicate selecting a ``test_size`` fraction of the labelled rows in each class.

    The fraction is exact to the nearest row. Assignment is pseudo-random and depends only on the
    seed and the row keys, which must be unique.
    """
    (split_id,) = _assign_stratified_splits(
        cases, [_train_test_spec(test_size, seed, key)]
    )
    return split_id == 1


def assign_fold(
    cases: DataFrame, num_folds: int, order_by: ColumnOrName = "employee_id"
) -> Column:
    """Return 1-based fold IDs, splitting each class into equal ranges by a unique numeric key."""
    (fold,) = _assign_stratified_splits(
        cases, [_kfold_spec(num_folds, as_column(order_by))]
    )
    return fold


def with_test_rows_and_folds(
    cases: DataFrame,
    settings: ModelSettings,
    key: Sequence[str],
    class_sizes: Sequence[int] = (),
) -> DataFrame:
    """Add ``is_test`` and an independent, pseudo-random ``fold``, computed in shared scans.

    Passing ``class_sizes`` (stayer and leaver counts) saves a scan without affecting the result.
    """
    seed = settings.random_state
    max_rows = max_group_rows(cases.sparkSession)
    fold_spec = _kfold_spec(
        settings.cv_folds, DeterministicRandom(key, seed).bits("fold")
    )
    specs = [_train_test_spec(settings.test_size, seed, key), fold_spec]
    initial_bin = (
        _assign_hash_bin(specs, class_sizes, max_rows) if class_sizes else None
    )
    split_id, fold = _assign_stratified_splits(cases, specs, initial_bin)
    return cases.withColumns({"is_test": split_id == 1, "fold": fold})


def add_class_weights(cases: DataFrame) -> DataFrame:
    """Return the labelled rows with a ``weight`` column that gives each class equal total weight."""
    labelled = cases.filter(LABELLED_PREDICATE)
    weights = compute_class_weights(
        dict(labelled.groupBy("attrition").count().collect())
    )
    weight = when(col("attrition") == 1, weights.get(1)).otherwise(weights.get(0))
    return labelled.withColumn("weight", weight.cast("double"))


def compute_class_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Compute balanced class weights as ``total_rows / (num_classes * class_size)``."""
    total_rows = sum(class_sizes.values())
    return {
        label: total_rows / (len(class_sizes) * size)
        for label, size in class_sizes.items()
    }


def _train_test_spec(test_size: float, seed: int, key: Sequence[str]) -> _SplitSpec:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    return _SplitSpec(
        DeterministicRandom(key, seed).bits("split"),
        [f"rint(count * {test_size}D)"],
        [test_size],
    )


def _kfold_spec(num_folds: int, order_by: Column) -> _SplitSpec:
    if num_folds < 2:
        raise ValueError(f"There must be at least 2 folds, not {num_folds}")
    start_ranks = [
        f"(count * {n} + {num_folds - 1}) div {num_folds}" for n in range(1, num_folds)
    ]
    return _SplitSpec(
        order_by, start_ranks, [n / num_folds for n in range(1, num_folds)]
    )


def _assign_hash_bin(
    specs: Sequence[_SplitSpec], class_sizes: Sequence[int], max_rows: int
) -> Column:
    """Assign hashes to equal-width bins, giving each hash near a split boundary its own bin.

    Up to about ``max_rows`` hashes per class get their own bin. Hashes are uniform over 64 bits, so
    a boundary is expected within three standard deviations of its fraction of that range. A
    boundary outside this margin is still found by the usual bin refinement.
    """
    stayers, leavers = (max(size, 1) for size in class_sizes)
    class_size = when(col("attrition") == 1, leavers).otherwise(stayers)
    normalized_hash = col("value") / 2.0**64 + 0.5
    edges = [floor(normalized_hash * _UNIFORM_BINS) / _UNIFORM_BINS]
    for spec_index, (_, _, fractions) in enumerate(specs):
        for fraction in fractions:
            stddev = sqrt(fraction * (1 - fraction) / class_size)
            margin = least(3 * stddev, max_rows / (2 * len(fractions)) / class_size)
            meets_lower_bound = (col("division") == spec_index) & (
                normalized_hash >= fraction - margin
            )
            edges.append(
                when(meets_lower_bound, least(normalized_hash, fraction + margin))
            )
    return greatest(*edges)


def _assign_stratified_splits(
    cases: DataFrame, specs: Sequence[_SplitSpec], initial_bin: Column | None = None
) -> list[Column]:
    """Return one column per spec, holding each row's 1-based split ID within its class."""
    sort_keys = posexplode(array(*[spec.order for spec in specs]))
    exploded = cases.filter(LABELLED_PREDICATE).select(
        "attrition", sort_keys.alias("division", "order")
    )
    rank_exprs = {
        f"start_{spec_index}_{index}": f"IF(division = {spec_index}, {rank}, NULL)"
        for spec_index, spec in enumerate(specs)
        for index, rank in enumerate(spec.starts)
    }
    split_ids = [lit(1)] * len(specs)
    boundaries = values_at_ranks(
        exploded, col("order"), ["division", "attrition"], rank_exprs, initial_bin
    )
    for row in boundaries.collect():
        spec_index, (order_by, start_ranks, _) = row.division, specs[row.division]
        split_index = total(
            flag(order_by >= row[f"start_{spec_index}_{i}"])
            for i in range(len(start_ranks))
        )
        matches_class = col("attrition") == row.attrition
        split_ids[spec_index] = when(matches_class, split_index + 1).otherwise(
            split_ids[spec_index]
        )
    return split_ids
