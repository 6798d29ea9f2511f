"""Tests for sampling and the classifier, checked against optimality conditions and Spark ML."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, expr

from rosterlens.config import ModelSettings
from rosterlens.model import assessment
from rosterlens.model.assessment import assess, cross_validate
from rosterlens.model.classifier import AttritionModel, SingleClassError
from rosterlens.model.inputs import KNOWN_FEATURES, is_usable
from rosterlens.model.sampling import (
    add_class_weights,
    stratified_split,
    with_test_rows_and_folds,
)
from rosterlens.operators.engagement import add_engagement_score
from rosterlens.operators.roc import ranking_auc
from rosterlens.queries import model as queries
from rosterlens.queries import risk, streams
from rosterlens.runtime.limits import MAX_GROUP_ROWS
from rosterlens.runtime.scratch import stage
from rosterlens.session import configured
from rosterlens.solvers import logistic
from rosterlens.sources.schemas import MissingColumnsError
from rosterlens.sources.tables import read_table
from tests.support import INF, NAN, collect_column, to_sorted_pandas, load, records

FEATURES = list(KNOWN_FEATURES[:10])
CASES_SCHEMA = "employee_id bigint, age double, salary double, attrition int"


class ReferenceModel:
    """Local logistic regression that minimises the AttritionModel objective by gradient descent."""

    def __init__(self, train_df: pd.DataFrame):
        self.means = train_df[FEATURES].mean()
        self.deviations = train_df[FEATURES].std(ddof=0)
        design = self._design(train_df)
        labels = train_df["attrition"].to_numpy()
        weights = len(labels) / (
            2 * np.where(labels == 1, labels.sum(), (1 - labels).sum())
        )
        learning_rate = 1 / (
            1 + np.linalg.eigvalsh(design.T * weights @ design).max() / 4
        )
        self.solution = np.zeros(design.shape[1])
        for _ in range(1500):
            errors = weights * (1 / (1 + np.exp(-design @ self.solution)) - labels)
            self.solution -= learning_rate * (
                design.T @ errors + np.r_[0, self.solution[1:]]
            )

    def probabilities(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(df) @ self.solution))

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        return np.c_[np.ones(len(df)), (df[FEATURES] - self.means) / self.deviations]


def _load_cases(data_dir: str) -> pd.DataFrame:
    return load(data_dir, "attrition_cases").set_index("employee_id").sort_index()


def _load_valid_cases(data_dir: str) -> pd.DataFrame:
    return _load_cases(data_dir).dropna(subset=FEATURES).query("attrition in (0, 1)")


def _pairwise_auc(scores: np.ndarray, labels: pd.Series) -> float:
    return (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean()) / 2


def _assert_scores_match_model(
    model: ReferenceModel, scored_df: pd.DataFrame, input_df: pd.DataFrame
) -> None:
    probs = model.probabilities(input_df)
    assert scored_df.index.equals(input_df.index)
    assert list(scored_df["probability"]) == pytest.approx(probs, abs=1e-6, nan_ok=True)
    assert list(scored_df["predicted"].fillna(-1)) == list(
        np.where(probs >= 0, probs > 0.5, -1)
    )


def test_coefficients_match_reference_model(spark, any_dir):
    intercept, *coefficients = ReferenceModel(_load_valid_cases(any_dir)).solution
    actual = to_sorted_pandas(
        queries.attrition_model_importance(spark, any_dir), "feature"
    ).loc[FEATURES]
    assert list(actual["coefficient"]) == pytest.approx(coefficients, abs=1e-6)
    assert list(actual["intercept"]) == pytest.approx([intercept] * 10, abs=1e-6)
    ranked = actual.sort_values(["importance", "feature"], ascending=[False, True])
    assert list(ranked["importance_rank"]) == list(range(1, 11))
    assert list(ranked["importance"]) == list(ranked["coefficient"].abs().round(4))


def test_fit_matches_spark_ml(spark, data_dir):
    cases = read_table(spark, data_dir, "attrition_cases").where(is_usable(FEATURES))
    model = AttritionModel.fit(cases.repartition(5))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    spark_model = LogisticRegression(
        labelCol="attrition",
        weightCol="weight",
        regParam=1 / cases.count(),
        standardization=False,
    ).fit(assembler.transform(add_class_weights(model.scaling.apply(cases))))
    assert list(model.coefficients.values()) == pytest.approx(
        list(spark_model.coefficients), abs=1e-4
    )
    assert model.intercept == pytest.approx(spark_model.intercept, abs=1e-4)


@pytest.mark.parametrize("sampled_rows", [5, 150])
def test_warm_start_converges_to_same_optimum_for_any_sample_size(
    spark, data_dir, sampled_rows
):
    with configured(spark, {MAX_GROUP_ROWS: sampled_rows}):
        model = AttritionModel.fit(read_table(spark, data_dir, "attrition_cases"))
    expected = ReferenceModel(_load_valid_cases(data_dir)).solution
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        expected, abs=1e-6
    )


def test_holdout_rows_do_not_leak_into_training(spark, any_dir):
    valid_df = _load_valid_cases(any_dir)
    actual = to_sorted_pandas(
        queries.holdout_predictions(spark, any_dir), "employee_id"
    )
    _assert_scores_match_model(
        ReferenceModel(valid_df[actual["split"] == "train"]), actual, valid_df
    )
    for _, class_df in actual.groupby("attrition"):
        assert abs((class_df["split"] == "test").sum() - 0.2 * len(class_df)) <= 0.5


def test_cross_validation_matches_per_fold_fits(spark, any_dir):
    valid_df = _load_valid_cases(any_dir)
    classes = valid_df.groupby("attrition")["attrition"]
    fold_ids = 5 * classes.cumcount() // classes.transform("size") + 1
    actual = to_sorted_pandas(queries.cross_validation(spark, any_dir), "fold")
    aucs = []
    for fold_id, fold_df in valid_df.groupby(fold_ids):
        probs = ReferenceModel(valid_df[fold_ids != fold_id]).probabilities(fold_df)
        aucs.append(_pairwise_auc(probs, fold_df["attrition"]))
        assert list(actual.loc[fold_id])[:2] == [
            len(fold_df),
            fold_df["attrition"].sum(),
        ]
    assert list(actual["roc_auc"]) == pytest.approx(aucs, abs=6e-5)
    assert list(actual.loc[1])[3:] == pytest.approx(
        [np.mean(aucs), np.std(aucs)], abs=6e-5
    )


def test_open_cases_are_scored_by_saved_model(spark, any_dir):
    actual = to_sorted_pandas(queries.score_open_cases(spark, any_dir), "employee_id")
    open_cases = _load_cases(any_dir).query("attrition.isna()")
    _assert_scores_match_model(
        ReferenceModel(_load_valid_cases(any_dir)), actual, open_cases
    )


def test_stream_scores_each_row_exactly_once(spark, odd_dir):
    actual = to_sorted_pandas(
        streams.stream_attrition_scores(spark, odd_dir), "employee_id"
    )
    _assert_scores_match_model(
        ReferenceModel(_load_valid_cases(odd_dir)), actual, _load_cases(odd_dir)
    )


def test_summary_metrics_are_consistent_and_close_to_full_dataset_fit(spark, data_dir):
    valid_df = _load_valid_cases(data_dir)
    (actual,) = records(queries.attrition_model_metrics(spark, data_dir))
    tn, fp, fn, tp = (actual[cell] for cell in ("tn", "fp", "fn", "tp"))
    assert (actual["rows_used"], actual["leavers"]) == (
        len(valid_df),
        valid_df["attrition"].sum(),
    )
    assert tp + fn == round(0.2 * actual["leavers"])
    assert actual["accuracy"] == round((tp + tn) / (tn + fp + fn + tp), 4)
    assert actual["f1_score"] == round(2 * tp / (2 * tp + fp + fn), 4)
    auc = _pairwise_auc(
        ReferenceModel(valid_df).probabilities(valid_df), valid_df["attrition"]
    )
    assert [actual["roc_auc"], actual["cv_auc_mean"]] == pytest.approx(
        [auc] * 2, abs=0.06
    )


def test_split_is_stratified_deterministic_and_uncorrelated_with_ids(
    spark, data_dir, either_plan
):
    cases = read_table(spark, data_dir, "attrition_cases")
    actual = to_sorted_pandas(
        queries.stratified_split(spark, data_dir, test_size=0.3), "employee_id"
    )
    is_test = actual["split"] == "test"
    for _, class_is_test in is_test.groupby(actual["attrition"]):
        assert abs(class_is_test.sum() - 0.3 * len(class_is_test)) <= 0.5
    assert abs(np.corrcoef(is_test, np.arange(len(actual)))[0, 1]) < 0.05
    assert collect_column(stratified_split(cases.repartition(7), 0.3), "split") == list(
        actual["split"]
    )
    assert collect_column(stratified_split(cases, 0.3, seed=0), "split") != list(
        actual["split"]
    )


@pytest.mark.parametrize(("share", "split"), [(0.1, "train"), (0.9, "test")])
def test_rounding_assigns_tiny_class_to_single_split(table, share, split):
    cases = table(
        "employee_id bigint, attrition int", [(1, 0), (2, 1), (3, 1), (4, None)]
    )
    assert collect_column(stratified_split(cases, share), "split") == [split] * 3


def test_fit_is_invariant_to_scale_offset_and_constant_features(table):
    rows = [(n, float(n % 17), 0.1, int(n % 17 + n % 5 > 13)) for n in range(300)]
    baseline = AttritionModel.fit(table(CASES_SCHEMA, rows))
    shifted = AttritionModel.fit(
        table(CASES_SCHEMA, rows).withColumn("age", expr("age / 64 + 1e9"))
    )
    assert (
        baseline.coefficients["salary"] == 0
        and baseline.scaling.deviations["salary"] == 1
    )
    assert shifted.coefficients == pytest.approx(baseline.coefficients, rel=1e-5)


def test_fit_converges_on_separable_classes_with_outlier(table):
    ages = np.r_[np.linspace(0, 1, 2000), 1.001, 1.002, 500.0]
    labels = (ages > 1).astype(int)
    rows = [(n, float(ages[n]), 1.0, int(labels[n])) for n in range(len(ages))]
    model = AttritionModel.fit(table(CASES_SCHEMA, rows))
    errors = (
        np.array(collect_column(model.score(table(CASES_SCHEMA, rows)), "probability"))
        - labels
    )
    errors *= len(ages) / (2 * np.bincount(labels)[labels])
    gradient = errors @ (ages - ages.mean()) / ages.std() + model.coefficients["age"]
    assert [errors.sum(), gradient] == pytest.approx([0, 0], abs=1e-5)


def test_solver_continues_while_small_steps_change_outlier_logit(table):
    values = np.r_[np.linspace(-0.01, 0.01, 200), 1e5]
    labels = (values > 0).astype(int)
    rows = [(float(value), int(value > 0), True) for value in values]
    examples = table("x double, label int, every boolean", rows).coalesce(1)
    unscaled_spec = logistic.TrainingSpec(
        np.zeros(1), np.ones(1), values[-1:], np.bincount(labels), np.ones(2)
    )
    intercept, slope = logistic.solve(examples, ["x"], {"every": unscaled_spec})[
        "every"
    ]
    errors = 1 / (1 + np.exp(-intercept - slope * values)) - labels
    assert [errors.sum(), errors @ values + slope] == pytest.approx([0, 0], abs=1e-6)


def test_model_save_load_round_trip(spark, table, tmp_path):
    model = AttritionModel.fit(
        table(CASES_SCHEMA, [(n, n / 7, n * 1e-9, n % 2) for n in range(20)])
    )
    model.save(spark, tmp_path / "model.json")
    assert AttritionModel.load(spark, tmp_path / "model.json") == model


def test_folds_without_both_classes_have_no_score(table):
    cases = table(CASES_SCHEMA, [(n, float(n), 1.0, int(n == 0)) for n in range(4)])
    cv_result = cross_validate(cases)
    assert [fold.rows for fold in cv_result.folds] == [2, 1, 0, 1, 0]
    assert cv_result.summary()["scores"] == [None] * 5


@pytest.mark.parametrize("train", [AttritionModel.fit, cross_validate, assess])
def test_training_requires_features_and_both_classes(table, train):
    cases = table(
        CASES_SCHEMA, [(1, 30.0, 1.0, 0), (2, 40.0, 1.0, 0), (3, NAN, 1.0, 1)]
    )
    with pytest.raises(SingleClassError, match="both classes"):
        train(cases)
    with pytest.raises(MissingColumnsError, match="None of the feature columns"):
        train(cases.drop("age", "salary"))


def test_settings_control_test_size_and_fold_count(table):
    cases = table(
        CASES_SCHEMA,
        [(n, float(n % 11), float(n % 3), int(n % 4 == 0)) for n in range(200)],
    )
    metrics = assess(cases, settings=ModelSettings(test_size=0.5, cv_folds=3)).metrics
    assert [sum(row) for row in metrics["confusion_matrix"]] == [75, 25]
    assert len(metrics["cross_validation"]["scores"]) == 3


def test_split_scaling_and_ranking_each_scan_valid_rows_once(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_stage(df, **metrics):
        staged = stage(df, **metrics)
        return replace(
            staged, rows=staged.rows.mapInArrow(count_rows, staged.rows.schema)
        )

    def solve_without_scans(examples, features, specs):
        return dict.fromkeys(specs, np.ones(len(features) + 1))

    monkeypatch.setattr(assessment, "stage", spy_stage)
    monkeypatch.setattr(logistic, "solve", solve_without_scans)
    columns = ("id AS employee_id", "id % 47 AS age", "int(id % 5 = 0) AS attrition")
    assert (
        assess(spark.range(20_000).selectExpr(*columns)).metrics["rows_used"] == 20_000
    )
    assert rows_read.value == 3 * 20_000


@pytest.mark.parametrize(
    "key",
    ["id", "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END"],
    ids=["unique keys", "repeated and null keys"],
)
def test_class_size_hints_do_not_change_split_or_folds(spark, key):
    label_expr = "IF(id % 11 = 0, NULL, int(id % 5 = 0)) AS attrition"
    cases = spark.range(5_500).selectExpr("id", f"{key} AS employee_id", label_expr)

    def assign_splits(*class_sizes):
        return with_test_rows_and_folds(
            cases, ModelSettings(), ["employee_id"], class_sizes
        )

    expected = to_sorted_pandas(assign_splits(), "id")
    assert to_sorted_pandas(assign_splits(4_000, 1_000), "id").equals(expected)
    assert to_sorted_pandas(assign_splits(10**12, 0), "id").equals(expected)


@pytest.mark.parametrize("sampled", ["id % 10 = 0", "score > 90", "false"])
def test_auc_is_independent_of_range_boundary_sample(spark, sampled):
    df = spark.range(500).selectExpr(
        "id", "id * 7 % 101 AS score", "int(id % 3 = 0) attrition"
    )
    (actual,) = ranking_auc(df, col("score"), [], sample=df.where(sampled)).collect()
    neg_scores, pos_scores = (
        scores.to_numpy()
        for _, scores in to_sorted_pandas(df, "id").groupby("attrition")["score"]
    )
    assert actual.roc_auc == pytest.approx(
        (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1.0, 1), (2, 30.0, NAN, 0), (3, 30.0, 1.0, None)]]
)
def test_assess_without_valid_rows_raises_single_class_error(table, rows):
    with pytest.raises(SingleClassError):
        assess(table(CASES_SCHEMA, rows))


def test_scaling_parameters_are_stored_in_column_metadata(spark, odd_dir):
    salaries = _load_valid_cases(odd_dir)["salary"]
    metadata = queries.standardize_features(spark, odd_dir).schema["salary"].metadata
    assert metadata == pytest.approx(
        {"mean": salaries.mean(), "deviation": salaries.std(ddof=0)}
    )


def test_engagement_is_weighted_mean_of_valid_signals(table):
    schema = "employee_id bigint, employee_satisfaction double, training_hours double"
    rows = [(1, 10.0, 0.0), (2, None, 30.0), (3, 99.0, INF), (4, NAN, None)]
    scored_df = add_engagement_score(table(schema, rows))
    assert collect_column(scored_df, "engagement_score") == pytest.approx(
        [0.75, 0.5, 1, None]
    )
    assert collect_column(scored_df, "engagement_signals") == [2, 1, 1, 0]


def test_low_engagement_predicts_attrition(spark, data_dir):
    valid_df = _load_valid_cases(data_dir)
    scores = to_sorted_pandas(risk.engagement_score(spark, data_dir), "employee_id")[
        "engagement_score"
    ]
    assert scores.dropna().between(0, 1).all()
    assert (
        _pairwise_auc(-scores[valid_df.index].to_numpy(), valid_df["attrition"]) > 0.6
    )
