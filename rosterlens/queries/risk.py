"""Queries for per-employee features, rule-based risk scores and risk reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from rosterlens.config import Config, load_config
from rosterlens.functions.numbers import finite_or_null
from rosterlens.operators import risk
from rosterlens.operators.baselines import Baselines
from rosterlens.operators.engagement import add_engagement_score
from rosterlens.operators.features import (
    ATTRITION_FEATURES,
    CONFIGURED_FEATURES,
    PEER_PAY_FEATURES,
    RISK_FACTORS,
    add_features,
)
from rosterlens.operators.profiling import profile_columns
from rosterlens.sources.tables import read_table


def build_all_features(
    spark: SparkSession, data_dir: str, report: Observation | None = None
) -> DataFrame:
    """Build the fourteen attrition features for each talent profile."""
    features = _load_features(spark, data_dir, ATTRITION_FEATURES)
    return risk.observe_risk_metrics(features, report or Observation())


def attrition_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's risk score (0 to 100) and its seven contributing factors."""
    return _load_features(
        spark, data_dir, [*RISK_FACTORS, "attrition_risk_score", "high_risk"]
    )


def configured_risk_score(
    spark: SparkSession, data_dir: str, config: Config | str | None = None
) -> DataFrame:
    """Compute employee risk scores (0 to 1) and flags using configured weights and thresholds."""
    settings = load_config(spark, config).feature_engineering
    profiles = read_table(spark, data_dir, "talent_profiles")
    features = add_features(profiles, CONFIGURED_FEATURES, settings)
    return features.select("employee_id", *CONFIGURED_FEATURES)


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score employee engagement (0 to 1) from satisfaction, rating, training and promotion."""
    scored = add_engagement_score(read_table(spark, data_dir, "attrition_cases"))
    return scored.select("employee_id", "engagement_score", "engagement_signals")


def peer_pay_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each salary with the department mean, the level mean and the exact peer median."""
    return _load_features(spark, data_dir, PEER_PAY_FEATURES)


def approx_salary_equity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each salary with a peer median estimated in a single pass."""
    profiles = read_table(spark, data_dir, "talent_profiles")
    feature_names = ["peer_median", "salary_equity_ratio"]
    approx_baselines = Baselines.measure(profiles, ["peers"], exact=False)
    features = add_features(profiles, feature_names, baselines=approx_baselines)
    return features.select(
        "employee_id", finite_or_null("salary").alias("salary"), *feature_names
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fourteen features: data type, missing values, mean, dispersion and range."""
    return profile_columns(
        _load_features(spark, data_dir, ATTRITION_FEATURES), ATTRITION_FEATURES
    )


def high_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mean risk score and high-risk headcount, overall and per department."""
    return risk.risk_summary(_load_risk_scores(spark, data_dir))


def top_risk_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 highest-risk active employees per department, for retention outreach."""
    return risk.top_risks(
        _load_risk_scores(spark, data_dir), read_table(spark, data_dir, "employees")
    )


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each risk score and threshold against actual attrition."""
    return risk.backtest(
        _load_risk_scores(spark, data_dir), read_table(spark, data_dir, "employees")
    )


def risk_factor_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition lift of each risk factor, for reviewing the score's weights."""
    risk_factors = _load_features(spark, data_dir, RISK_FACTORS)
    return risk.factor_lift(risk_factors, read_table(spark, data_dir, "employees"))


def high_risk_adverse_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the high-risk flag for adverse impact by gender, department and job level."""
    return risk.adverse_impact(
        _load_risk_scores(spark, data_dir), read_table(spark, data_dir, "employees")
    )


def _load_features(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    profiles = read_table(spark, data_dir, "talent_profiles")
    return add_features(profiles, names).select("employee_id", *names)


def _load_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_features(
        read_table(spark, data_dir, "talent_profiles"), ["attrition_risk_score"]
    )
