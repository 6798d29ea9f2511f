"""Employee engagement scoring from features available before the outcome is known."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from rosterlens.functions.numbers import clip, finite_or_null, flag, total
from rosterlens.sources.schemas import get_existing_columns, require_columns


class Signal(NamedTuple):
    """A signal's weight and the values that scale to 0 (no engagement) and 1 (full engagement)."""

    weight: float
    none_at: float
    full_at: float


ENGAGEMENT_SIGNALS = {
    "employee_satisfaction": Signal(weight=0.45, none_at=1, full_at=10),
    "last_performance_rating": Signal(weight=0.25, none_at=1, full_at=5),
    "training_hours": Signal(weight=0.15, none_at=0, full_at=60),
    "years_since_last_promotion": Signal(weight=0.15, none_at=5, full_at=0),
}


def add_engagement_score(
    df: DataFrame, signals: Mapping[str, Signal] = ENGAGEMENT_SIGNALS
) -> DataFrame:
    """Add ``engagement_score`` (0 to 1) and ``engagement_signals`` (the number of signals used).

    The score is the weighted mean of a row's available signals, or null if there are none. Scaling
    bounds are fixed rather than fitted, so the score does not depend on other rows or on labels.
    It can be added before a train/test split, or in a stream, without data leakage.
    """
    signal_cols = get_existing_columns(df, signals)
    require_columns(df, signal_cols or signals)
    valid_flags, weights, contributions = [], [], []
    for name in signal_cols:
        weight, none_at, full_at = signals[name]
        scaled_value = clip((col(name) - none_at) / (full_at - none_at), 0.0, 1.0)
        valid_flags.append(flag(finite_or_null(name).isNotNull()))
        weights.append(valid_flags[-1] * weight)
        contributions.append(weights[-1] * scaled_value)
    score = try_divide(total(contributions), total(weights))
    return df.withColumns(
        {"engagement_score": score, "engagement_signals": total(valid_flags)}
    )
