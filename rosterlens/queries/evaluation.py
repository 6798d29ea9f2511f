"""Queries that evaluate the attrition predictions of the retention tools in the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround

from rosterlens.operators import evaluation, roc
from rosterlens.sources.tables import read_table

_TOOL_KEYS = ["tool"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's prediction counts by actual and predicted class."""
    return evaluation.confusion_matrix(
        _load_confusion_counts(spark, data_dir), _TOOL_KEYS
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's accuracy, precision, recall and F1."""
    return evaluation.binary_metrics(
        _load_confusion_counts(spark, data_dir), _TOOL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's per-class precision, recall and F1, with macro and weighted averages."""
    return evaluation.classification_report(
        _load_confusion_counts(spark, data_dir), _TOOL_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's exact ROC AUC, rounded to 4 decimal places."""
    auc_df = roc.roc_auc(read_table(spark, data_dir, "score_log"), _TOOL_KEYS)
    return auc_df.withColumn("roc_auc", bround("roc_auc", 4))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tool's ROC AUC to within 0.002, without ranking the score log."""
    return roc.estimate_roc_auc(read_table(spark, data_dir, "score_log"), _TOOL_KEYS)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tool's predicted and observed attrition across ten probability bins."""
    return evaluation.calibration(read_table(spark, data_dir, "score_log"), _TOOL_KEYS)


def metrics_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tool's selection and error rates across genders."""
    scores_df, employees_df = (
        read_table(spark, data_dir, name) for name in ("score_log", "employees")
    )
    return evaluation.metrics_by_group(scores_df, employees_df, "tool", "gender")


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(
        read_table(spark, data_dir, "score_log"), _TOOL_KEYS
    )
