"""The attrition classifier: class-balanced, L2-penalised logistic regression on scaled features."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, exp, expr, lit, when

from rosterlens.functions.names import quoted, verbatim
from rosterlens.model.inputs import (
    KNOWN_FEATURES,
    has_features,
    is_usable,
    select_features,
)
from rosterlens.model.sampling import compute_class_weights
from rosterlens.model.scaling import Scaling
from rosterlens.operators.evaluation import predict_label
from rosterlens.runtime.summaries import create_local_table
from rosterlens.solvers import logistic
from rosterlens.sources.documents import read_document, write_document

_IMPORTANCE_SCHEMA = "feature string, coefficient double, importance double, importance_rank int, intercept double"


class SingleClassError(ValueError):
    """Raised when the training data does not contain both leavers and stayers."""

    def __init__(self) -> None:
        super().__init__(
            "Training needs both classes: leavers and stayers with all their features"
        )


@dataclass(frozen=True)
class AttritionModel:
    """A fitted classifier and its scaling. Scores via column expressions, so supports streaming."""

    scaling: Scaling
    coefficients: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, cases: DataFrame, candidates: Sequence[str] = KNOWN_FEATURES
    ) -> "AttritionModel":
        """Train on the usable rows, using the candidate features present in ``cases``."""
        (model,) = fit_models(cases, select_features(cases, candidates), [lit(True)])
        if model is None:
            raise SingleClassError
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AttritionModel":
        model_data = read_document(spark, path)
        return cls(
            Scaling(**model_data["scaling"]),
            model_data["coefficients"],
            model_data["intercept"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its scaling as one JSON document."""
        write_document(spark, asdict(self), path)

    def log_odds(self) -> Column:
        """Return the log-odds for rows with all features. Ranks rows the same as probability."""
        means = self.scaling.means
        stddevs = self.scaling.deviations
        terms = [
            f"({quoted(name)} - {means[name]!r}D) * {coefficient / stddevs[name]!r}D"
            for name, coefficient in self.coefficients.items()
        ]
        return expr(" + ".join(terms)) + self.intercept

    def probability(self) -> Column:
        """Return the attrition probability, or null if any feature is missing (no imputation)."""
        return when(
            has_features(list(self.coefficients)), 1 / (1 + exp(-self.log_odds()))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` column and the ``predicted`` label derived from it."""
        scored = df.withColumn("probability", self.probability())
        return scored.withColumn("predicted", predict_label("probability"))

    def importances(self) -> dict[str, float]:
        """Return absolute coefficients to 4 decimals, sorted descending, breaking ties by name."""
        magnitudes = {
            name: round(abs(weight), 4) for name, weight in self.coefficients.items()
        }
        return dict(sorted(magnitudes.items(), key=lambda entry: (-entry[1], entry[0])))

    def importance_table(self, spark: SparkSession) -> DataFrame:
        ranking = [
            (feature, self.coefficients[feature], importance, rank, self.intercept)
            for rank, (feature, importance) in enumerate(
                self.importances().items(), start=1
            )
        ]
        return create_local_table(spark, ranking, _IMPORTANCE_SCHEMA)


def fit_models(
    cases: DataFrame,
    features: Sequence[str],
    training_filters: Sequence[Column],
    observed_df: DataFrame | None = None,
) -> list[AttritionModel | None]:
    """Fit one model per filter on the matching usable rows, sharing scans across all models.

    Scaling and class weights are computed only from each model's own training rows. If those rows
    are missing a class, that model's entry is None. To collect observed metrics on ``cases``, also
    pass the observed DataFrame as ``observed_df``; only the first scan reads it.
    """
    masks = {
        f"_trains_{index}": condition
        for index, condition in enumerate(training_filters)
    }
    examples = _select_training_examples(cases, features, masks)
    first_scan_df = (
        examples
        if observed_df is None
        else _select_training_examples(observed_df, features, masks)
    )
    group_stats = (
        first_scan_df.groupBy("label", *masks).agg(*Scaling.moments(features)).collect()
    )

    scalings, training_specs = {}, {}
    for mask_col in masks:
        training_stats = [group for group in group_stats if group[mask_col]]
        if {group.label for group in training_stats} == {0, 1}:
            scalings[mask_col] = Scaling.pooled(training_stats, features)
            training_specs[mask_col] = _build_logistic_problem(
                scalings[mask_col], training_stats
            )

    models = {}
    for mask_col, solution in logistic.solve(
        examples, features, training_specs
    ).items():
        intercept, *coefficients = solution.tolist()
        coefficients_by_feature = dict(zip(features, coefficients, strict=True))
        models[mask_col] = AttritionModel(
            scalings[mask_col], coefficients_by_feature, intercept
        )
    return [models.get(mask_col) for mask_col in masks]


def _select_training_examples(
    cases: DataFrame, features: Sequence[str], masks: Mapping[str, Column]
) -> DataFrame:
    return cases.filter(is_usable(features)).select(
        col("attrition").cast("int").alias("label"),
        *[verbatim(name).cast("double") for name in features],
        *[condition.alias(mask_col) for mask_col, condition in masks.items()],
    )


def _build_logistic_problem(
    scaling: Scaling, group_stats: Sequence[Row]
) -> logistic.TrainingSpec:
    class_sizes = {
        label: sum(group.size for group in group_stats if group.label == label)
        for label in (0, 1)
    }
    means = np.array(list(scaling.means.values()))
    stddevs = np.array(list(scaling.deviations.values()))
    extrema = np.array(
        [bounds for group in group_stats for bounds in (group.lows, group.highs)]
    )
    return logistic.TrainingSpec(
        means=means,
        deviations=stddevs,
        reaches=np.abs(extrema - means).max(axis=0) / stddevs,
        class_sizes=np.array(list(class_sizes.values())),
        class_weights=np.array(list(compute_class_weights(class_sizes).values())),
    )
