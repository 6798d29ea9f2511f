"""Tests for cleaning, features and reports with missing columns or custom settings."""

import logging

import pytest

from rosterlens.config import FeatureSettings, RiskWeights
from rosterlens.operators import preparation
from rosterlens.operators.attrition import attrition_counts
from rosterlens.operators.cleaning import clean_export
from rosterlens.operators.encoding import OneHotEncoding
from rosterlens.operators.fairness import independence_tests
from rosterlens.operators.features import ATTRITION_FEATURES, add_features
from rosterlens.operators.imputation import fill_missing
from rosterlens.queries.sql import render_statement
from rosterlens.sources.schemas import MissingColumnsError
from rosterlens.sources.tables import read_table
from tests.support import (
    NAN,
    assert_tables_equal,
    collect_column,
    collect_by_key,
    records,
    run_sql,
)


def test_clean_export_reports_counts_and_skips_missing_columns(table, caplog):
    rows = [
        (1, "Mid", "10"),
        (1, "Mid", "10"),
        (2, "Mid", "20"),
        (3, "Mid", "?"),
        (4, "", None),
    ]
    cleaned = clean_export(
        table("`Employee ID` bigint, ` Level ` string, SALARY string", rows)
    )
    assert (cleaned.rows_read, cleaned.rows_removed, cleaned.salaries_filled) == (
        5,
        1,
        1,
    )
    assert cleaned.rows.columns == ["employee_id", "level", "salary"]
    assert collect_column(cleaned.rows, "salary") == [10, 20, 15, None]
    assert "no satisfaction_score" in caplog.text and "no hire_date" in caplog.text


def test_clean_export_deduplicates_on_raw_values(table):
    rows = [("n/a", "a"), ("?", "a"), ("?", "b"), ("?", "b"), (None, "?"), ("?", None)]
    cleaned = clean_export(table("salary string, notes string", rows), unused=["notes"])
    assert records(cleaned.rows) == [{"salary": None}] * 5


def test_prepare_logs_warning_for_each_skipped_step(table, caplog):
    df = table("employee_id bigint", [(1,)])
    assert preparation.prepare(df).columns == df.columns
    assert [record.levelno for record in caplog.records] == [logging.WARNING] * 5


def test_single_rating_column_has_zero_trend_and_volatility(table):
    (row,) = records(preparation.add_rating_summary(table("rating_2 double", [(3.5,)])))
    assert row == {
        "rating_2": 3.5,
        "avg_rating": 3.5,
        "rating_trend": 0,
        "rating_volatility": 0,
    }


def test_duplicate_cut_points_leave_salary_bands_empty(table, either_plan):
    df = table(
        "employee_id bigint, salary double", enumerate([1, 1, 1, 1, 1, 2, 3, NAN])
    )
    bands = collect_column(preparation.add_salary_band(df), "salary_band")
    assert bands == ["P0-20"] * 5 + ["P80-100"] * 2 + [None]
    assert collect_column(
        preparation.add_salary_band(df.filter("isnan(salary)")), "salary_band"
    ) == [None]


def test_group_mode_imputation_breaks_ties_by_code_point(table):
    rows = [
        (1, "HR", "😀"),
        (2, "HR", "Ａ"),
        (3, "HR", None),
        (4, "IT", None),
        (5, None, None),
    ]
    df = table("employee_id bigint, department string, level string", rows)
    imputed_df = fill_missing(df, modes={"level": ["department"]})
    assert collect_column(imputed_df, "level") == ["😀", "Ａ", "Ａ", None, None]


def test_one_hot_encoding_stores_category_metadata_and_encodes_unseen_data(table):
    schema = "employee_id bigint, level string, gender string"
    train_df = table(schema, [(1, "b", "x"), (2, "a", "x"), (3, "c", None)])
    encoded_df = OneHotEncoding.fit(train_df, ["level", "gender"]).apply(
        table(schema, [(1, "c", "x"), (2, "new", "x")])
    )
    assert encoded_df.schema["level_flags"].metadata == {"categories": ["b", "c"]}
    assert collect_column(encoded_df, "level_flags") == [[0, 1], [0, 0]]
    assert collect_column(encoded_df, "gender_flags") == [[], []]


def test_each_feature_can_be_added_independently(spark, odd_dir):
    profiles_df = read_table(spark, odd_dir, "talent_profiles")
    expected = run_sql(render_statement("build_all_features"), odd_dir)
    for feature in ATTRITION_FEATURES:
        result_df = add_features(profiles_df, [feature])
        columns = ["employee_id", feature]
        assert result_df.columns == [*profiles_df.columns, feature]
        assert_tables_equal(
            result_df.select(columns).toArrow(), expected.select(columns)
        )


def test_feature_requires_only_its_own_input_columns(table):
    df = table("employee_id bigint, performance_rating_3 double", [(1, 2.0)])
    assert collect_column(add_features(df, ["low_rating"]), "low_rating") == [1]
    with pytest.raises(MissingColumnsError, match="department, salary"):
        add_features(df, ["low_pay"])
    with pytest.raises(ValueError, match="Unknown features: luck"):
        add_features(df, ["luck"])


def test_identical_salaries_are_not_flagged_as_low_pay(table):
    rows = [(n, "HR", 0.1) for n in range(3)]
    df = table("employee_id bigint, department string, salary double", rows)
    assert collect_column(add_features(df, ["low_pay"]), "low_pay") == [0] * 3


def test_risk_score_uses_configured_weights_and_thresholds(spark, odd_dir):
    weights = RiskWeights(0.7, 0.6, 0, 0, 0, 0, 0)
    settings = FeatureSettings(
        promotion_gap_threshold=40,
        manager_change_threshold=9,
        risk_score_weights=weights,
    )
    features = ["promotion_gap_months", "manager_changes_2yr", "risk_score"]
    df = read_table(spark, odd_dir, "talent_profiles")
    for months, changes, score in (
        add_features(df, features, settings).select(features).collect()
    ):
        assert score == pytest.approx(
            min(0.7 * (months > 40) + 0.6 * (changes >= 9), 1)
        )


def test_missing_feature_column_produces_error_row(table):
    df = table("gender string, attrition int", [("Male", 0), ("Female", 0)])
    actual = collect_by_key(
        independence_tests(attrition_counts(df), df.columns), "feature"
    )
    assert list(actual["gender"].values()) == ["gender", 2, 0, 0, 1, False, None]
    assert (actual["level"]["error"], actual["level"]["chi2"]) == (
        "column not found",
        None,
    )
