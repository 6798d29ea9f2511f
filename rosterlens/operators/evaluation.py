"""Evaluation metrics for attrition predictions.

``scores_df`` must contain ``probability`` and the label ``attrition``. Rows without a finite
probability or a known label are ignored. Metrics are grouped by ``group_cols``, such as the scoring
tool or the cross-validation fold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, expr

from rosterlens.functions.numbers import ColumnOrName, as_column, is_finite, safe_divide
from rosterlens.operators.attrition import LABELLED_PREDICATE
from rosterlens.operators.fairness import with_impact_ratio
from rosterlens.runtime.joins import join_skewed

DECISION_THRESHOLD = 0.5

# Confusion matrix cells, as (actual, predicted).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_TOTAL_COUNT_SQL = "tn + fp + fn + tp"
# SQL expressions for each metric, as (numerator, denominator).
_RATIOS = {
    "accuracy": ("tp + tn", _TOTAL_COUNT_SQL),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
    "flagged_rate": ("tp + fp", _TOTAL_COUNT_SQL),
    "false_positive_rate": ("fp", "fp + tn"),
}
_CLASS_RATIOS = ("precision", "recall", "f1_score")


def predict_label(probability: ColumnOrName) -> Column:
    """Return 1 if strictly above the decision threshold, otherwise 0. Nulls are preserved."""
    return (as_column(probability) > DECISION_THRESHOLD).cast("int")


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter(is_finite("probability")).filter(LABELLED_PREDICATE)


def confusion_counts(
    scores_df: DataFrame, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group, one column each. Supports streaming."""
    predictions_df = filter_valid_scores(scores_df).withColumn(
        "predicted", predict_label("probability")
    )
    return predictions_df.groupBy(*group_cols).agg(*confusion_aggregates())


def confusion_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``confusion_counts``. Requires a ``predicted`` column."""
    return [
        expr(f"count_if(attrition = {actual} AND predicted = {predicted}) AS {cell}")
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_metrics(*names: str, decimals: int | None = None) -> list[Column]:
    """Return the named metric expressions over ``confusion_counts``. A zero denominator yields 0."""
    metrics = [safe_divide(*map(expr, _RATIOS[name]), 0.0) for name in names]
    if decimals is not None:
        metrics = [bround(metric, decimals) for metric in metrics]
    return [metric.alias(name) for metric, name in zip(metrics, names, strict=True)]


def confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``confusion_counts`` into four rows per group, including zero counts."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.select(
        *group_cols, expr(f"stack(4, {stack_args}) AS (actual, predicted, cases)")
    )


def binary_metrics(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy and positive-class precision, recall and F1 from ``confusion_counts``."""
    metrics = confusion_metrics("accuracy", *_CLASS_RATIOS, decimals=4)
    return counts_df.select(*group_cols, expr(f"{_TOTAL_COUNT_SQL} AS cases"), *metrics)


def classification_report(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per class present, plus macro and weighted averages."""
    # For class 0 (retained employees), swap the positive and negative cells.
    per_class_sql = (
        "stack(2, '0', tp, fn, fp, tn, '1', tn, fp, fn, tp) AS (entry, tn, fp, fn, tp)"
    )
    class_metrics_df = (
        counts_df.select(*group_cols, expr(per_class_sql))
        .filter("tp + fp + fn > 0")
        .withColumn("support", expr("tp + fn"))
        .select(
            *group_cols,
            "entry",
            "support",
            *confusion_metrics("accuracy", *_CLASS_RATIOS),
        )
    )
    # Expand each class into three weighted rows: its own entry and one for each average.
    entries_sql = "stack(3, entry, 1L, 'macro avg', 1L, 'weighted avg', support) AS (entry, weight)"
    weighted_means = [
        expr(f"sum({name} * weight) / sum(weight) AS {name}") for name in _CLASS_RATIOS
    ]
    return (
        class_metrics_df.select(
            *group_cols, "support", "accuracy", *_CLASS_RATIOS, expr(entries_sql)
        )
        .groupBy(*group_cols, "entry")
        .agg(
            *weighted_means,
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def calibration(
    scores_df: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare mean predicted probability with the observed attrition rate in each bin.

    The range 0 to 1 is split into equal-width, right-inclusive bins numbered from 1.
    Out-of-range probabilities are assigned to the nearest bin.
    """
    bin_index = expr(
        f"int(greatest(ceil(least(probability, 1) * {num_bins}), 1)) AS band"
    )
    agg_exprs = (
        "count(*) AS cases",
        "avg(probability) AS mean_probability",
        "avg(attrition) AS attrition_rate",
        "avg(pow(probability - attrition, 2)) AS brier_score",
    )
    return (
        filter_valid_scores(scores_df)
        .groupBy(*group_cols, bin_index)
        .agg(*map(expr, agg_exprs))
    )


def metrics_by_group(
    scores_df: DataFrame, employees_df: DataFrame, partition_col: str, group_col: str
) -> DataFrame:
    """Compute flag and error rates per employee group within each value of ``partition_col``.

    The four-fifths rule is applied to the flag rate.
    """
    membership_df = employees_df.select("employee_id", group_col).dropna()
    valid_df = filter_valid_scores(scores_df).select(
        "employee_id", partition_col, "probability", "attrition"
    )
    rates_df = confusion_counts(
        join_skewed(valid_df, membership_df, ["employee_id"]),
        [partition_col, group_col],
    ).select(
        partition_col,
        group_col,
        expr("tp + fp AS flagged"),
        expr(f"{_TOTAL_COUNT_SQL} AS cases"),
        *confusion_metrics("flagged_rate", "recall", "false_positive_rate"),
    )
    return with_impact_ratio(rates_df, partition_col, "flagged", "cases").drop(
        "flagged"
    )
