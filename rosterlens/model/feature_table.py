"""Build a single table with all features supported by the classifier."""

from pyspark.sql import DataFrame

from rosterlens.config import FeatureSettings
from rosterlens.functions.numbers import finite_or_null
from rosterlens.model.inputs import KNOWN_FEATURES, is_usable
from rosterlens.operators.engagement import add_engagement_score
from rosterlens.operators.features import add_features
from rosterlens.sources.schemas import ATTRITION_CASES, require_columns

_CASE_FEATURES = [name for name in KNOWN_FEATURES if name in ATTRITION_CASES]
_PROFILE_FEATURES = [
    name for name in KNOWN_FEATURES if name not in (*_CASE_FEATURES, "engagement_score")
]


def build_feature_table(
    cases: DataFrame, profiles: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return each case with its raw features, engagement score and talent profile features.

    Profile features are computed relative to all profiles, including those with no matching case.
    Missing values stay null, and no feature depends on the label. A row is ``trainable`` if it has
    a valid label and no missing features.
    """
    require_columns(cases, ("employee_id", "attrition", *_CASE_FEATURES))
    case_features = add_engagement_score(cases).withColumns(
        {name: finite_or_null(name) for name in _CASE_FEATURES}
    )
    profile_features = add_features(profiles, _PROFILE_FEATURES, settings).select(
        "employee_id", *_PROFILE_FEATURES
    )
    joined = case_features.drop(*_PROFILE_FEATURES).join(
        profile_features, "employee_id", "left"
    )
    trainable = is_usable(KNOWN_FEATURES).alias("trainable")
    return joined.select("employee_id", *KNOWN_FEATURES, "attrition", trainable)
