"""Holdout evaluation and cross-validation for the attrition classifier."""

import logging
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from rosterlens.config import ModelSettings
from rosterlens.functions.draws import hash_columns
from rosterlens.functions.numbers import ColumnOrName
from rosterlens.model.classifier import AttritionModel, SingleClassError, fit_models
from rosterlens.model.inputs import KNOWN_FEATURES, is_usable, select_features
from rosterlens.model.sampling import (
    assign_fold,
    stratified_split,
    with_test_rows_and_folds,
)
from rosterlens.operators.evaluation import binary_metrics, classification_report
from rosterlens.operators.roc import cut_point_sample_size, ranking_auc
from rosterlens.runtime.samples import ObservedSample
from rosterlens.runtime.scratch import scratch_scope, stage
from rosterlens.runtime.summaries import coalesce_if_small, create_local_table

log = logging.getLogger(__name__)

# Fold IDs start at 1, so 0 is reserved for the test set.
_TEST_PART = 0

_FOLDS_SCHEMA = (
    "fold int, fold_rows bigint, fold_leavers bigint, "
    "roc_auc double, roc_auc_mean double, roc_auc_std double"
)
_SUMMARY_METRICS_SCHEMA = (
    "rows_used bigint, leavers bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
    "accuracy double, precision double, recall double, f1_score double, "
    "roc_auc double, cv_auc_mean double, cv_auc_std double"
)


class FoldResult(NamedTuple):
    rows: int
    leavers: int
    roc_auc: float | None


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation results in fold order. A fold that is missing a class has no score."""

    folds: Sequence[FoldResult]

    def summary(self) -> dict[str, Any]:
        """Return fold scores with their mean and population standard deviation, to 4 decimals."""
        scores = [fold.roc_auc for fold in self.folds if fold.roc_auc is not None]
        return {
            "folds": len(self.folds),
            "roc_auc_mean": _round_score(statistics.fmean(scores) if scores else None),
            "roc_auc_std": _round_score(statistics.pstdev(scores) if scores else None),
            "scores": [_round_score(fold.roc_auc) for fold in self.folds],
        }

    def table(self, spark: SparkSession) -> DataFrame:
        summary = self.summary()
        auc_stats = (summary["roc_auc_mean"], summary["roc_auc_std"])
        rows = [
            (fold_id, fold.rows, fold.leavers, _round_score(fold.roc_auc), *auc_stats)
            for fold_id, fold in enumerate(self.folds, start=1)
        ]
        return create_local_table(spark, rows, _FOLDS_SCHEMA)


class Training(NamedTuple):
    """The classifier fitted on the training set, with its evaluation metrics."""

    model: AttritionModel
    metrics: dict[str, Any]

    def headline(self, spark: SparkSession) -> DataFrame:
        """Return the summary metrics as a single-row DataFrame."""
        metrics = self.metrics
        cv_metrics = self.metrics["cross_validation"]
        summary_row = (
            metrics["rows_used"],
            metrics["leavers"],
            *[count for row in metrics["confusion_matrix"] for count in row],
            *[
                metrics[name]
                for name in ("accuracy", "precision", "recall", "f1_score", "roc_auc")
            ],
            cv_metrics["roc_auc_mean"],
            cv_metrics["roc_auc_std"],
        )
        return create_local_table(spark, [summary_row], _SUMMARY_METRICS_SCHEMA)


def fit_with_holdout(
    cases: DataFrame,
    candidates: Sequence[str] = KNOWN_FEATURES,
    settings: ModelSettings = ModelSettings(),
    key: Sequence[str] = ("employee_id",),
) -> tuple[AttritionModel, DataFrame]:
    """Fit on a training split of the usable rows. Return the model and both splits, scored."""
    features = select_features(cases, candidates)
    usable_df = cases.filter(is_usable(features))
    split_df = stratified_split(
        usable_df, settings.test_size, settings.random_state, key
    )
    model = AttritionModel.fit(split_df.filter("split = 'train'"), features)
    return model, model.score(split_df)


def cross_validate(
    cases: DataFrame,
    candidates: Sequence[str] = KNOWN_FEATURES,
    folds: int = 5,
    order: ColumnOrName = "employee_id",
) -> CrossValidation:
    """Run stratified k-fold cross-validation on the usable rows.

    Scaling and class weights are computed from each model's own training rows. All models are
    fitted in shared scans, and all folds are scored and ranked together.
    """
    features = select_features(cases, candidates)
    usable_df = cases.filter(is_usable(features))
    split_df = usable_df.withColumn("fold", assign_fold(usable_df, folds, order))
    models = fit_models(split_df, features, _fold_training_filters(folds))
    if not any(models):
        raise SingleClassError
    return _summarize_cross_validation(_evaluate_holdout_sets(split_df, models), models)


def assess(
    cases: DataFrame,
    candidates: Sequence[str] = KNOWN_FEATURES,
    settings: ModelSettings = ModelSettings(),
    key: Sequence[str] = ("employee_id",),
) -> Training:
    """Fit and evaluate on a train/test split of the usable rows, and cross-validate on all of them.

    The usable rows are staged first, pruned to the columns needed for training. The statistics
    needed for splitting and ranking are observed in earlier scans, so each step takes one pass.
    """
    spark = cases.sparkSession
    features = select_features(cases, candidates)
    case_id = hash_columns(key).alias("case_id")
    with scratch_scope():
        selected = cases.select(case_id, "attrition", *features)
        staged = stage(
            _prevent_filter_pushdown(selected).filter(is_usable(features)),
            class_sizes=expr("array(count_if(attrition = 0), count_if(attrition = 1))"),
        )
        class_sizes = staged.metrics["class_sizes"]
        split_df = with_test_rows_and_folds(
            staged.rows, settings, ["case_id"], class_sizes
        )
        sample = ObservedSample(
            split_df, staged.row_count, cut_point_sample_size(spark)
        )
        training_filters = [~col("is_test"), *_fold_training_filters(settings.cv_folds)]
        model, *fold_models = fit_models(
            split_df, features, training_filters, sample.watched
        )
        if model is None:
            raise SingleClassError
        holdout_metrics = _evaluate_holdout_sets(
            split_df, fold_models, model, coalesce_if_small(sample.rows())
        )
    cv_result = _summarize_cross_validation(holdout_metrics, fold_models)
    metrics = {
        "rows_used": sum(fold.rows for fold in cv_result.folds),
        "leavers": sum(fold.leavers for fold in cv_result.folds),
        **_compute_test_metrics(spark, holdout_metrics.get(_TEST_PART)),
        "cross_validation": cv_result.summary(),
        "feature_importance": model.importances(),
    }
    log.info(
        "Held-out accuracy %s, ROC AUC %s", metrics["accuracy"], metrics["roc_auc"]
    )
    return Training(model, metrics)


def _prevent_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Prevent the optimizer from inlining every column expression into a downstream filter."""
    return rows.select(inline(array(struct("*"))))


def _fold_training_filters(folds: int) -> list[Column]:
    return [col("fold") != fold_id for fold_id in range(1, folds + 1)]


def _evaluate_holdout_sets(
    split_df: DataFrame,
    fold_models: Sequence[AttritionModel | None],
    test_model: AttritionModel | None = None,
    sample: DataFrame | None = None,
) -> dict[int, Row]:
    """Compute metrics for each fold and the test set, using the model trained without those rows.

    All rows are ranked. ``sample`` only determines how the ranking is partitioned across tasks.
    """
    score = lit(0.0)
    for fold_id, model in enumerate(fold_models, start=1):
        if model:
            score = when(col("fold") == fold_id, model.log_odds()).otherwise(score)
    score_structs = [struct(col("fold").alias("part"), score.alias("score"))]
    if test_model:
        test_struct = struct(
            lit(_TEST_PART).alias("part"), test_model.log_odds().alias("score")
        )
        score_structs.append(when(col("is_test"), test_struct))

    def score_rows(rows: DataFrame) -> DataFrame:
        return rows.select("attrition", inline(array(*score_structs))).filter(
            "part IS NOT NULL"
        )

    sample = None if sample is None else score_rows(sample)
    metrics_df = ranking_auc(
        score_rows(split_df), col("score"), ["part"], cut_off=0.0, sample=sample
    )
    return {row.part: row for row in metrics_df.collect()}


def _summarize_cross_validation(
    holdout_metrics: Mapping[int, Row], models: Sequence[AttritionModel | None]
) -> CrossValidation:
    """Build the per-fold results. A fold without a model has counts but no score."""
    folds = [FoldResult(0, 0, None)] * len(models)
    for index, model in enumerate(models):
        if row := holdout_metrics.get(index + 1):
            folds[index] = FoldResult(
                row.leavers + row.stayers, row.leavers, row.roc_auc if model else None
            )
    return CrossValidation(folds)


def _compute_test_metrics(spark: SparkSession, test: Row | None) -> dict[str, Any]:
    test = test or Row(tp=0, fp=0, leavers=0, stayers=0, roc_auc=None)
    confusion_counts = [
        test.stayers - test.fp,
        test.fp,
        test.leavers - test.tp,
        test.tp,
    ]
    counts_df = create_local_table(
        spark, [confusion_counts], "tn long, fp long, fn long, tp long"
    )
    report = classification_report(coalesce_if_small(counts_df), []).drop("accuracy")
    entries = [row.asDict() for row in sorted(report.collect())]
    return {
        **binary_metrics(counts_df, []).drop("cases").first().asDict(),
        "roc_auc": _round_score(test.roc_auc),
        "confusion_matrix": [confusion_counts[:2], confusion_counts[2:]],
        "classification_report": {entry.pop("entry"): entry for entry in entries},
    }


def _round_score(score: float | None) -> float | None:
    return None if score is None else round(score, 4)
