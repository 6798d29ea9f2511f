"""Per-employee attrition features and the rule-based risk scores built from them."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, zeroifnull

from rosterlens.config import FeatureSettings
from rosterlens.functions.numbers import clip, finite_or_null, flag, safe_divide, total
from rosterlens.functions.ratings import row_stddev, row_mean
from rosterlens.operators.baselines import BASELINE_PREFIX, Baselines, ProfileColumns
from rosterlens.sources.schemas import require_columns

ATTRITION_FEATURES = (
    "recent_rating",
    "rating_trend",
    "avg_rating",
    "rating_volatility",
    "promotion_gap_months",
    "promotion_gap_flag",
    "manager_changes_2yr",
    "manager_change_flag",
    "salary_vs_dept_avg",
    "salary_vs_level_avg",
    "salary_equity_ratio",
    "satisfaction_gap",
    "workload_score",
    "attrition_risk_score",
)
RISK_FACTORS = (
    "long_promotion_gap",
    "manager_changed",
    "low_pay",
    "low_satisfaction",
    "low_rating",
    "declining_rating",
    "volatile_rating",
)
CONFIGURED_FEATURES = (
    "salary_ratio",
    "promotion_gap_flag",
    "high_manager_change",
    "salary_below_avg",
    "satisfaction_below_avg",
    "risk_score",
)
PEER_PAY_FEATURES = (
    "department_mean",
    "level_mean",
    "peer_median",
    "salary_vs_dept_avg",
    "salary_vs_level_avg",
    "salary_equity_ratio",
)

# Baselines required by the risk scores and by the full feature set, respectively.
RISK_BASELINES = ("department", "promotion")
ALL_BASELINES = (*RISK_BASELINES, "level", "peers", "workload")

# Ratings are low below LOW_RATING, and volatile if their standard deviation exceeds VOLATILE_RATINGS.
LOW_RATING = 3
VOLATILE_RATINGS = 0.5
# Minimum attrition risk score for an employee to be classified as high risk.
HIGH_RISK_SCORE = 50


def add_features(
    df: DataFrame,
    feature_names: Sequence[str] = ATTRITION_FEATURES,
    settings: FeatureSettings = FeatureSettings(),
    columns: ProfileColumns = ProfileColumns(),
    baselines: Baselines | None = None,
) -> DataFrame:
    """Add the requested features from ``FeatureDefinitions``, replacing columns of the same name.

    Only the input columns and baselines these features depend on are required. Baselines are
    computed from ``df`` unless provided, in which case ``df`` may be a streaming DataFrame.
    """
    if unknown := [name for name in feature_names if not _is_feature(name)]:
        raise ValueError(f"Unknown features: {', '.join(unknown)}")
    definitions = FeatureDefinitions(columns, settings)
    features = {name: getattr(definitions, name) for name in feature_names}
    require_columns(df, sorted(definitions.inputs_used))
    if baselines is None:
        baselines = Baselines.measure(df, definitions.baselines_used, columns)
    return baselines.only(definitions.baselines_used).evaluate(df, features)


def computable_features(
    df: DataFrame,
    feature_names: Sequence[str],
    columns: ProfileColumns = ProfileColumns(),
) -> list[str]:
    """Filter ``feature_names`` to known features whose input columns exist in ``df``."""
    features = [name for name in feature_names if _is_feature(name)]
    missing = columns.names() - set(df.columns)
    return [
        name
        for name in features
        if not (missing and missing & _get_required_inputs(name, columns))
    ]


def _is_feature(name: str) -> bool:
    return hasattr(FeatureDefinitions, name) and not name.startswith("_")


def _get_required_inputs(name: str, columns: ProfileColumns) -> set[str]:
    definitions = FeatureDefinitions(columns, FeatureSettings())
    getattr(definitions, name)
    return definitions.inputs_used


class FeatureDefinitions:
    """Column expressions for all features. Non-finite inputs are treated as null; flags are never null.

    Tracks the input columns and baselines required by the features accessed so far.
    """

    def __init__(self, columns: ProfileColumns, settings: FeatureSettings):
        self._columns = columns
        self._settings = settings
        self.inputs_used: set[str] = set()
        self.baselines_used: set[str] = set()

    # Ratings

    @cached_property
    def recent_rating(self) -> Column:
        return self._input(self._columns.ratings[-1])

    @cached_property
    def rating_trend(self) -> Column:
        """The latest rating minus the oldest; 0 if either is missing."""
        return zeroifnull(self.recent_rating - self._input(self._columns.ratings[0]))

    @cached_property
    def avg_rating(self) -> Column:
        return row_mean(self._ratings)

    @cached_property
    def rating_volatility(self) -> Column:
        """The sample standard deviation of the ratings; 0 if there are fewer than two."""
        return zeroifnull(row_stddev(self._ratings))

    @cached_property
    def low_rating(self) -> Column:
        return flag(self.recent_rating < LOW_RATING)

    @cached_property
    def declining_rating(self) -> Column:
        return flag(self.rating_trend < 0)

    @cached_property
    def volatile_rating(self) -> Column:
        return flag(self.rating_volatility > VOLATILE_RATINGS)

    # Career

    @cached_property
    def promotion_gap_months(self) -> Column:
        """Months since the last promotion, imputed with the global median if missing."""
        months = self._input(self._columns.months_since_promotion)
        return coalesce(months, self._baseline("promotion", "median"))

    @cached_property
    def promotion_gap_flag(self) -> Column:
        return flag(self.promotion_gap_months > self._settings.promotion_gap_threshold)

    @cached_property
    def manager_changes_2yr(self) -> Column:
        """The reported number of manager changes as an integer; 0 if missing."""
        return clip(zeroifnull(self._manager_changes), -9e18, 9e18).cast("bigint")

    @cached_property
    def manager_change_flag(self) -> Column:
        return flag(self._manager_changes >= 1)

    @cached_property
    def high_manager_change(self) -> Column:
        return flag(self._manager_changes >= self._settings.manager_change_threshold)

    # Pay. Ratios that cannot be computed default to the neutral value 1.

    @cached_property
    def department_mean(self) -> Column:
        return self._baseline("department", "salary")

    @cached_property
    def level_mean(self) -> Column:
        return self._baseline("level", "salary")

    @cached_property
    def peer_median(self) -> Column:
        """The median salary of employees in the same department and level."""
        return self._baseline("peers", "median")

    @cached_property
    def salary_vs_dept_avg(self) -> Column:
        return safe_divide(self._salary, self.department_mean, 1.0)

    @cached_property
    def salary_vs_level_avg(self) -> Column:
        return safe_divide(self._salary, self.level_mean, 1.0)

    @cached_property
    def salary_equity_ratio(self) -> Column:
        return safe_divide(self._salary, self.peer_median, 1.0)

    @cached_property
    def low_pay(self) -> Column:
        return flag(self.salary_vs_dept_avg < 1)

    # Satisfaction and workload

    @cached_property
    def satisfaction_gap(self) -> Column:
        """Satisfaction minus the department mean; 0 if either is missing."""
        satisfaction = self._input(self._columns.satisfaction)
        return zeroifnull(satisfaction - self._baseline("department", "satisfaction"))

    @cached_property
    def low_satisfaction(self) -> Column:
        return flag(self.satisfaction_gap < 0)

    @cached_property
    def workload_score(self) -> Column:
        """Rating times satisfaction per month of tenure, imputed with the global median if missing."""
        columns = self._columns
        self.inputs_used |= {
            columns.ratings[-1],
            columns.satisfaction,
            columns.tenure_months,
        }
        return coalesce(columns.workload(), self._baseline("workload", "median"))

    # Risk

    @cached_property
    def attrition_risk_score(self) -> Column:
        """The weighted sum of the seven risk factors, from 0 to 100. Any manager change counts."""
        return self._risk_points(self.manager_change_flag)

    @cached_property
    def high_risk(self) -> Column:
        return self.attrition_risk_score >= HIGH_RISK_SCORE

    @cached_property
    def risk_score(self) -> Column:
        """The weighted risk score from 0 to 1, using the configured manager change threshold."""
        return self._risk_points(self.high_manager_change) / 100

    # Feature aliases used by the risk reports and the classifier.
    long_promotion_gap = property(lambda self: self.promotion_gap_flag)
    manager_changed = property(lambda self: self.manager_change_flag)
    salary_ratio = property(lambda self: self.salary_vs_dept_avg)
    salary_below_avg = property(lambda self: self.low_pay)
    satisfaction_below_avg = property(lambda self: self.low_satisfaction)

    def _risk_points(self, manager_factor: Column) -> Column:
        weights = self._settings.risk_score_weights
        factors = [
            (self.promotion_gap_flag, weights.promotion_gap),
            (manager_factor, weights.manager_change),
            (self.low_pay, weights.salary_below_avg),
            (self.low_satisfaction, weights.satisfaction_below_avg),
            (self.low_rating, weights.low_rating),
            (self.declining_rating, weights.declining_trend),
            (self.volatile_rating, weights.rating_volatility),
        ]
        # Two-decimal weights scale to whole points, so floating-point error cannot break ties.
        points = total(factor * round(100.0 * weight, 10) for factor, weight in factors)
        return least(points, lit(100.0))

    def _input(self, name: str) -> Column:
        self.inputs_used.add(name)
        return finite_or_null(name)

    def _baseline(self, kind: str, statistic: str) -> Column:
        self.inputs_used.update(self._columns.keys_of(kind))
        self.baselines_used.add(kind)
        return col(f"{BASELINE_PREFIX}{kind}_{statistic}")

    @cached_property
    def _ratings(self) -> list[Column]:
        return [self._input(name) for name in self._columns.ratings]

    @cached_property
    def _salary(self) -> Column:
        return self._input(self._columns.salary)

    @cached_property
    def _manager_changes(self) -> Column:
        return self._input(self._columns.manager_changes)
