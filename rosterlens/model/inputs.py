"""Feature selection and row filters for the classifier's training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rosterlens.functions.names import quoted
from rosterlens.operators.attrition import LABELLED_PREDICATE
from rosterlens.sources.schemas import (
    MissingColumnsError,
    get_existing_columns,
    require_columns,
)

# Feature columns the classifier uses when present: raw features first, then engineered ones.
KNOWN_FEATURES = (
    "age",
    "years_at_company",
    "salary",
    "employee_satisfaction",
    "last_performance_rating",
    "promotions_last_5_years",
    "years_since_last_promotion",
    "work_accidents",
    "training_hours",
    "manager_changes",
    "recent_rating",
    "rating_trend",
    "avg_rating",
    "rating_volatility",
    "promotion_gap_flag",
    "high_manager_change",
    "salary_below_avg",
    "salary_ratio",
    "satisfaction_below_avg",
    "engagement_score",
    "risk_score",
)


def select_features(
    cases: DataFrame, candidates: Sequence[str] = KNOWN_FEATURES
) -> list[str]:
    """Return the candidates present in ``cases``. Raise if there are none, or no label column."""
    features = get_existing_columns(cases, candidates)
    if not features:
        raise MissingColumnsError(
            f"None of the feature columns exists: {', '.join(candidates)}"
        )
    require_columns(cases, ["attrition"])
    return features


def has_features(features: Sequence[str]) -> Column:
    """Return a predicate for rows with a finite value for every feature."""
    return expr(
        " AND ".join(f"abs({quoted(name)}) < double('Infinity')" for name in features)
    )


def is_usable(features: Sequence[str]) -> Column:
    """Return a predicate for rows with a valid label and all features finite. Never null."""
    return (expr(LABELLED_PREDICATE) & has_features(features)).eqNullSafe(True)
