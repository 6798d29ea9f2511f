"""Test expected pay and the pay equity reports against row-level least squares in NumPy."""

import numpy as np
import pandas as pd
import pytest

from rosterlens.operators import pay_gaps
from rosterlens.operators.expected_pay import (
    adjusted_pay_gap,
    equity_scores,
    with_fair_salary,
)
from rosterlens.operators.insights import pay_equity_insights
from rosterlens.operators.promotion import promotion_rates, promotion_tests
from rosterlens.operators.representation import representation_by_level
from rosterlens.plans.pay_equity import build_report
from rosterlens.queries import pay
from rosterlens.queries.sql import render_statement
from rosterlens.sources.schemas import MissingColumnsError
from rosterlens.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    collect_column,
    to_sorted_pandas,
    collect_by_key,
    load,
    records,
    run_sql,
)

FACTORS = ["job_level", "department"]
PAYROLL_SCHEMA = "record_id bigint, gender string, job_level string, salary double"


def _load_records_with_salary(data_dir: str) -> pd.DataFrame:
    return (
        load(data_dir, "pay_records")
        .dropna(subset="salary")
        .set_index("record_id")
        .sort_index()
    )


def _design(df: pd.DataFrame) -> np.ndarray:
    return np.c_[np.ones(len(df)), pd.get_dummies(df[FACTORS], drop_first=True)].astype(
        float
    )


def _compute_expected_scores(df: pd.DataFrame) -> pd.DataFrame:
    design = _design(df)
    expected = design @ np.linalg.lstsq(design, df["salary"], rcond=1e-10)[0]
    is_valid = (np.abs(expected) > 0.01) & (design.shape[1] > 1)
    scores = (df["salary"] / np.where(is_valid, expected, NAN)).round(4)
    status = pd.cut(
        scores, [-INF, 0.95, 1.05, INF], labels=["underpaid", "fair", "overpaid"]
    )
    status = status.cat.add_categories("unknown").fillna("unknown")
    return df.assign(expected_salary=expected, equity_score=scores, status=status)


def _assert_close(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.index) == list(expected.index)
    for name, values in expected.items():
        assert list(actual[name]) == pytest.approx(
            list(values), abs=1e-6, nan_ok=True
        ), name


def _run_named_query(name: str, data_dir: str, index_col: str) -> pd.DataFrame:
    return run_sql(render_statement(name), data_dir).to_pandas().set_index(index_col)


def test_equity_scores_match_row_level_fit(spark, any_dir):
    expected = _compute_expected_scores(_load_records_with_salary(any_dir))[
        ["salary", "expected_salary", "equity_score", "status"]
    ]
    _assert_close(
        to_sorted_pandas(pay.equity_scores(spark, any_dir), "record_id"), expected
    )


def test_fits_separate_model_per_entity(spark, any_dir):
    entity_scores = [
        _compute_expected_scores(df)
        for _, df in _load_records_with_salary(any_dir).groupby("entity_id")
    ]
    expected = pd.concat(entity_scores).sort_index()[
        ["entity_id", "equity_score", "status"]
    ]
    _assert_close(
        to_sorted_pandas(pay.equity_scores_per_entity(spark, any_dir), "record_id"),
        expected,
    )


def test_equity_status_by_gender_matches_reference(spark, any_dir):
    scored_df = _compute_expected_scores(_load_records_with_salary(any_dir))
    expected = pd.crosstab(scored_df["gender"], scored_df["status"])[
        ["underpaid", "fair", "overpaid"]
    ]
    expected["total"] = expected.sum(axis=1)
    expected["underpaid_share"] = expected["underpaid"] / expected["total"]
    expected["mean_equity_score"] = scored_df.groupby("gender")["equity_score"].mean()
    _assert_close(
        to_sorted_pandas(pay.equity_status_by_gender(spark, any_dir), "gender"),
        expected,
    )


def test_pay_remediation_cost_matches_reference(spark, any_dir):
    scored_df = _compute_expected_scores(_load_records_with_salary(any_dir)).query(
        "salary > 0"
    )
    keys = ["department", "gender"]
    salary = scored_df["salary"]
    target = scored_df["expected_salary"]
    is_underpaid = (scored_df["status"] == "underpaid") & (target > 0)
    costs = scored_df[keys].assign(
        records=1,
        underpaid=is_underpaid,
        payroll=salary,
        cost_to_fair=is_underpaid * (0.9501 * target - salary),
        cost_to_expected=is_underpaid * (target - salary),
    )
    _assert_close(
        to_sorted_pandas(pay.pay_remediation_cost(spark, any_dir), *keys),
        costs.groupby(keys).sum(),
    )


def test_remediated_salaries_score_as_fair(spark, data_dir):
    payroll = read_table(spark, data_dir, "pay_records")
    remediated_df = with_fair_salary(equity_scores(payroll)).where(
        "status = 'underpaid'"
    )
    rescored_df = equity_scores(
        remediated_df.selectExpr(*FACTORS, "fair_salary AS salary"), fit_on=payroll
    )
    assert rescored_df.select("status", "equity_score").distinct().collect() == [
        ("fair", 0.9501)
    ]


def test_adjusted_gap_equals_gender_coefficient_of_full_model(spark, any_dir):
    df = _load_records_with_salary(any_dir).query("gender in ('Male', 'Female')")
    is_male = df["gender"] == "Male"
    gender_coef = np.linalg.lstsq(np.c_[is_male, _design(df)], df["salary"])[0][0]
    male_pay = df["salary"][is_male]
    female_pay = df["salary"][~is_male]
    raw_gap = male_pay.mean() - female_pay.mean()
    pct_scale = 100 / male_pay.mean()
    expected = [
        len(male_pay),
        len(female_pay),
        male_pay.mean(),
        female_pay.mean(),
        raw_gap * pct_scale,
    ]
    (actual,) = records(pay.adjusted_pay_gap(spark, any_dir))
    assert list(actual.values()) == pytest.approx(
        [*expected, gender_coef, gender_coef * pct_scale]
    )


def test_adjusted_gap_is_null_when_gender_is_collinear_with_job_level(table):
    rows = [
        (1, "Male", "VP", 200.0),
        (2, "Female", "Mid", 100.0),
        (3, "Female", "Mid", 100.0),
    ]
    (actual,) = records(adjusted_pay_gap(table(PAYROLL_SCHEMA, rows)))
    assert (actual["raw_gap_percent"], actual["adjusted_gap"]) == (50, None)


def test_pay_equity_report_matches_reference(spark, any_dir):
    payroll = load(any_dir, "pay_records")
    keys = ["gender", "job_level"]
    expected = payroll.groupby(keys)["salary"].agg(
        records="size", mean_salary="mean", median_salary="median"
    )
    gender_totals, level_totals = (
        expected.groupby(key)["records"].transform("sum") for key in keys
    )
    underpaid_counts = (
        _compute_expected_scores(_load_records_with_salary(any_dir))
        .query("status == 'underpaid'")
        .groupby(keys)
        .size()
    )
    expected = expected.assign(
        expected_records=gender_totals * level_totals / expected["records"].sum(),
        underpaid=underpaid_counts.reindex(expected.index, fill_value=0),
    )
    gaps = _run_named_query("gender_pay_gap", any_dir, "gender")["gap_percent"].rename(
        "gender_gap_percent"
    )
    rates = _run_named_query("promotion_rate_by_gender", any_dir, "gender")[
        "promotion_rate"
    ]
    actual = to_sorted_pandas(pay.pay_equity_report(spark, any_dir), *keys)
    _assert_close(actual, expected.join(gaps).join(rates))


def test_insights_report_no_issues_for_equal_pay(table):
    rows = [
        (n, ("Male", "Female")[n % 2], ("Mid", "VP")[n // 4], 100.0) for n in range(8)
    ]
    assert list(
        collect_by_key(pay_equity_insights(table(PAYROLL_SCHEMA, rows)), "kind")
    ) == ["none"]


def test_status_is_unknown_with_fewer_than_two_categories(table):
    df = table(PAYROLL_SCHEMA, [(1, "Male", "Mid", 90.0), (2, "Female", None, 110.0)])
    assert collect_column(equity_scores(df), "status", "record_id") == ["unknown"] * 2


def test_chi_square_applies_yates_correction_to_2x2_table(table):
    counts = {
        ("Male", "Mid"): 299,
        ("Male", "VP"): 9,
        ("Female", "Mid"): 49,
        ("Female", "VP"): 42,
    }
    rows = [(0, *cell, None) for cell, count in counts.items() for _ in range(count)]
    expected = 399 * (abs(299 * 42 - 9 * 49) - 399 / 2) ** 2 / (308 * 91 * 348 * 51)
    cell = representation_by_level(table(PAYROLL_SCHEMA, rows)).first()
    assert (cell.chi2, cell.degrees_of_freedom, cell.significant) == (
        round(expected, 4),
        1,
        True,
    )


def test_handles_missing_optional_columns(table):
    df = table(PAYROLL_SCHEMA, [(1, "Male", "Mid", 90.0), (2, "Female", "VP", 110.0)])
    assert "pay_gap_by_department" not in build_report(df)
    assert pay_gaps.mean_pay_gap(df, "department").isEmpty()
    assert promotion_rates(df).isEmpty() and promotion_tests(df).isEmpty()


def test_missing_promotion_flag_falls_back_to_years_since_promotion(table):
    rows = [("Male", years) for years in (2.0, 2.1, None, -INF)]
    (actual,) = records(
        promotion_rates(table("gender string, years_since_promotion double", rows))
    )
    assert list(actual.values()) == ["Male", 25, 1, 4]


@pytest.mark.parametrize(
    "job", [pay_gaps.gender_pay_gap, build_report, pay_equity_insights]
)
def test_error_lists_missing_required_columns(table, job):
    with pytest.raises(MissingColumnsError, match="job_level, salary"):
        job(table("gender string", []))
