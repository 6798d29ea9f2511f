"""Queries that train and apply the attrition classifier on the attrition cases."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.config import Config, load_config
from rosterlens.model import sampling
from rosterlens.model.assessment import assess, cross_validate, fit_with_holdout
from rosterlens.model.classifier import AttritionModel
from rosterlens.model.feature_table import build_feature_table
from rosterlens.model.inputs import is_usable, select_features
from rosterlens.model.scaling import Scaling
from rosterlens.operators.engagement import add_engagement_score
from rosterlens.runtime.filesystem import join_path
from rosterlens.runtime.scratch import create_scratch_dir
from rosterlens.sources.tables import read_table, write_table


def model_feature_table(
    spark: SparkSession, data_dir: str, config: Config | str | None = None
) -> DataFrame:
    """Build and write all 21 classifier features for every case, for training and scoring."""
    profiles_df = read_table(spark, data_dir, "talent_profiles")
    feature_config = load_config(spark, config).feature_engineering
    features_df = build_feature_table(
        _read_attrition_cases(spark, data_dir), profiles_df, feature_config
    )
    return write_table(features_df, create_scratch_dir(spark, "features").path)


def stratified_split(
    spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Split the labelled employees into training and test sets, stratified by attrition."""
    labels_df = _read_attrition_cases(spark, data_dir).select(
        "employee_id", "attrition"
    )
    return sampling.stratified_split(labels_df, test_size, seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weight for each labelled employee that balances the two attrition classes."""
    return sampling.add_class_weights(
        _read_attrition_cases(spark, data_dir).select("employee_id", "attrition")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of all rows with a scaler fitted on the usable rows.

    The scaling parameters are stored in the column metadata.
    """
    cases = _read_attrition_cases(spark, data_dir)
    features = select_features(cases)
    flagged_df = cases.select(
        "employee_id", is_usable(features).alias("is_usable"), *features
    )
    return Scaling.fit(flagged_df.filter("is_usable"), features).apply(flagged_df)


def attrition_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all labelled employees and rank the features by coefficient magnitude."""
    return AttritionModel.fit(_read_attrition_cases(spark, data_dir)).importance_table(
        spark
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict attrition probability for all usable rows with a model trained on 80% of them."""
    _, predictions_df = fit_with_holdout(_read_attrition_cases(spark, data_dir))
    return predictions_df.select(
        "employee_id", "attrition", "split", "probability", "predicted"
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified five-fold cross-validation and return the ROC AUC of each fold."""
    return cross_validate(_read_attrition_cases(spark, data_dir)).table(spark)


def attrition_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's holdout and cross-validation metrics, with engagement as a feature."""
    return assess(
        add_engagement_score(_read_attrition_cases(spark, data_dir))
    ).headline(spark)


def score_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the model, then predict attrition probability for unlabelled cases."""
    cases = _read_attrition_cases(spark, data_dir)
    model_path = join_path(
        create_scratch_dir(spark, "model").path, "attrition_model.json"
    )
    AttritionModel.fit(cases).save(spark, model_path)
    predictions_df = AttritionModel.load(spark, model_path).score(
        cases.filter("attrition IS NULL")
    )
    return predictions_df.select("employee_id", "probability", "predicted")


def _read_attrition_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attrition_cases")
