"""Feature standardization (z-score scaling)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, expr

from rosterlens.functions.names import quoted, verbatim
from rosterlens.functions.numbers import finite_or_null


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature in the training data."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute scaling statistics from training data. All feature values must be finite."""
        return cls.pooled(
            train_df.agg(*cls.moments(features)).filter("size > 0").take(1), features
        )

    @staticmethod
    def moments(features: Sequence[str]) -> list[Column]:
        """Return aggregates for a group's row count and per-feature mean, variance, min and max.

        A constant feature uses its value as the mean, since summing can introduce rounding error.
        """
        agg_templates = {
            "means": "IF(min({0}) = max({0}), max({0}), avg({0}))",
            "variances": "var_pop({0})",
            "lows": "min({0})",
            "highs": "max({0})",
        }
        feature_exprs = [f"double({quoted(name)})" for name in features]
        aggregates = [
            expr(f"array({', '.join(map(template.format, feature_exprs))}) AS {name}")
            for name, template in agg_templates.items()
        ]
        return [count("*").alias("size"), *aggregates]

    @classmethod
    def pooled(cls, group_stats: Sequence[Row], features: Sequence[str]) -> "Scaling":
        """Combine per-group ``moments`` into one scaling. A standard deviation of 0 becomes 1."""
        if not group_stats:
            return cls(dict.fromkeys(features), dict.fromkeys(features, 1.0))
        sizes = [group.size for group in group_stats]
        reference_means = np.array(group_stats[0].means)
        offsets = np.array([group.means for group in group_stats]) - reference_means
        mean_offset = np.average(offsets, axis=0, weights=sizes)
        second_moments = (
            np.array([group.variances for group in group_stats])
            + (offsets - mean_offset) ** 2
        )
        stddevs = np.sqrt(np.average(second_moments, axis=0, weights=sizes))
        return cls(
            dict(zip(features, (reference_means + mean_offset).tolist(), strict=True)),
            dict(
                zip(features, np.where(stddevs > 0, stddevs, 1.0).tolist(), strict=True)
            ),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardize each feature column and store its scaling statistics in column metadata."""
        return df.select(
            *[
                self._scaled(name) if name in self.means else verbatim(name)
                for name in df.columns
            ]
        )

    def _scaled(self, name: str) -> Column:
        mean = self.means[name]
        stddev = self.deviations[name]
        scaled = (finite_or_null(name) - mean) / stddev
        return scaled.alias(name, metadata={"mean": mean, "deviation": stddev})
