"""Tests on small datasets with hand-calculated expected values."""

import json
from datetime import date

import pytest

from rosterlens.config import Config
from rosterlens.operators import evaluation, managers, raises, risk, turnover
from rosterlens.operators.attrition import attrition_cube
from rosterlens.operators.features import RISK_FACTORS
from rosterlens.operators.outliers import iqr_outliers
from rosterlens.operators.profiling import profile_columns
from rosterlens.operators.promotion import promotion_tests
from rosterlens.plans.audit import audit_outcome, with_tenure_band
from tests.support import NAN, collect_column, collect_by_key, records, utc

TENURE_SCHEMA = (
    "team string, hire_date timestamp, is_active boolean, term_date timestamp"
)
STATUS_SCHEMA = "employee_id long, is_active boolean, term_date timestamp"
MANAGER_HISTORY_SCHEMA = (
    "employee_id long, manager_id long, change_date timestamp, recorded_at timestamp"
)
RISK_SCORE_SCHEMA = "employee_id long, department string, attrition_risk_score double"
SCORE_LOG_SCHEMA = "employee_id long, tool string, probability double, attrition int"
EMPLOYEE_VERSION_SCHEMA = (
    "employee_id long, exported_at timestamp, salary string, is_active string"
)


def _assert_rows(df, *expected: tuple) -> None:
    actual = sorted((tuple(row.values()) for row in records(df)), key=str)
    assert actual == [pytest.approx(row) for row in expected]


def test_turnover_includes_months_without_events_and_counts_excluded_rows(table):
    tenures = [
        ("a", utc(2024, 8, 31, 23), True, None),
        ("a", utc(2024, 8, 1), False, utc(2024, 10, 1)),
        ("a", utc(2024, 8, 1), False, None),
        ("a", utc(2024, 8, 2), False, utc(2024, 8, 1)),
        ("b", None, True, None),
    ]
    _assert_rows(
        turnover.monthly_turnover(table(TENURE_SCHEMA, tenures), "team"),
        ("a", date(2024, 10, 1), 0, 1, 1, 2 / 3, 2),
        ("a", date(2024, 11, 1), 0, 0, 1, 0, 2),
        ("a", date(2024, 12, 1), 0, 0, 1, 0, 2),
        ("a", date(2024, 8, 1), 2, 0, 2, 0, 2),
        ("a", date(2024, 9, 1), 0, 0, 2, 0, 2),
        ("b", None, 0, 0, 0, None, 1),
    )
    _assert_rows(turnover.monthly_turnover(table(TENURE_SCHEMA, []), "team"))


def test_retention_curve_right_censors_recent_hires(table):
    tenures = [
        ("a", utc(2024, 1, 1), False, utc(2024, 2, 5)),
        ("a", utc(2024, 11, 25), True, None),
        ("a", utc(2024, 1, 1), False, utc(2024, 4, 5)),
        ("a", utc(2024, 6, 1), False, utc(2025, 3, 1)),
        ("a", utc(2024, 6, 1), None, None),
    ]
    _assert_rows(
        turnover.retention_curve(table(TENURE_SCHEMA, tenures), "team"),
        ("a", 1, 4, 1, 0.75, 1),
        ("a", 3, 2, 1, 0.375, 1),
        ("a", 7, 1, 0, 0.375, 1),
    )
    _assert_rows(turnover.retention_curve(table(TENURE_SCHEMA, []), "team"))


def test_attrition_uses_manager_at_termination_and_breaks_ties_by_latest_record(table):
    jan, jul = utc(2024, 1, 1), utc(2024, 7, 1)
    employees_df = table(
        STATUS_SCHEMA,
        [(1, False, jan), (2, True, None), (3, True, None), (4, None, None)],
    )
    history = [
        (1, 10, jan, jan),
        (1, 20, jul, jul),
        (2, 10, jan, jul),
        (2, 20, jan, jan),
    ]
    history += [
        (3, 10, jan, jan),
        (3, 20, jan, jan),
        (3, 20, jan, jan),
        (4, 20, jan, jan),
    ]
    result_df = managers.attrition_by_manager(
        employees_df, table(MANAGER_HISTORY_SCHEMA, history)
    )
    _assert_rows(result_df, (10, 2, 1, 0.5, 3), (20, 1, 0, 0, 4))
    _assert_rows(
        managers.attrition_by_manager(employees_df, table(MANAGER_HISTORY_SCHEMA, []))
    )


def test_manager_change_lookback_is_exactly_730_days(table):
    cutoff = utc(2023, 1, 2)
    before_cutoff = utc(2023, 1, 1, 23, 59, 59)
    now = utc(2025, 1, 1)
    employees_df = table(
        STATUS_SCHEMA, [(1, False, None), (2, True, None), (3, False, cutoff)]
    )
    history = [(1, 10, cutoff, now), (1, 20, now, now), (1, 10, now, now)]
    history += [(2, 10, before_cutoff, now), (2, 20, now, now)]
    result_df = managers.attrition_by_manager_changes(
        employees_df, table(MANAGER_HISTORY_SCHEMA, history)
    )
    _assert_rows(result_df, (0, 2, 1, 0.5), (1, 1, 1, 1))


def test_attrition_cube_uses_null_dimensions_only_for_totals(table):
    schema = "team string, level string, attrition int"
    cases_df = table(
        schema, [("a", "x", 1), ("a", None, 0), (None, "x", 1), ("b", "y", None)]
    )
    _assert_rows(
        attrition_cube(cases_df, ["team", "level"]),
        ("all", None, None, 3, 2, 0.6667),
        ("level", None, "x", 2, 2, 1),
        ("team", "a", None, 2, 1, 0.5),
        ("team,level", "a", "x", 1, 1, 1),
    )
    _assert_rows(attrition_cube(table(schema, []), ["team", "level"]))


def test_backtest_groups_tied_scores_under_one_threshold(table):
    scored_df = table(
        RISK_SCORE_SCHEMA,
        [(1, "a", 60.0), (2, "a", 60.0), (3, "a", 15.0), (4, "a", 90.0)],
    )
    employees_df = table(
        STATUS_SCHEMA,
        [(1, False, None), (2, True, None), (3, False, None), (4, None, None)],
    )
    expected = [(15, 1, 1, 1, 3, 2 / 3, 1), (60, 2, 1, 0.5, 2, 0.5, 0.5)]
    _assert_rows(risk.backtest(scored_df, employees_df), *expected)
    _assert_rows(risk.backtest(table(RISK_SCORE_SCHEMA, []), employees_df))


def test_risk_summary_always_includes_grand_total_row(table):
    scored_df = table(RISK_SCORE_SCHEMA, [(1, "a", 50.0), (2, None, 40.0)])
    expected = [("all", "all", 2, 45, 1, 0.5), ("department", "a", 1, 50, 1, 1)]
    _assert_rows(risk.risk_summary(scored_df), *expected)
    _assert_rows(
        risk.risk_summary(table(RISK_SCORE_SCHEMA, [])),
        ("all", "all", 0, None, 0, None),
    )


def test_factor_lift_compares_flagged_and_unflagged_attrition(table):
    schema = ", ".join(["employee_id long", *(f"{name} int" for name in RISK_FACTORS)])
    flags_df = table(schema, [(n, int(n < 4), *[0] * 6) for n in range(8)])
    employees_df = table(
        STATUS_SCHEMA, [(n, n not in (0, 1, 2, 7), None) for n in range(8)]
    )
    actual = collect_by_key(risk.factor_lift(flags_df, employees_df), "factor")
    assert list(actual["long_promotion_gap"].values())[1:] == pytest.approx(
        [3, 4, 1, 4, 3, 2**0.5]
    )
    assert list(actual["low_pay"].values())[1:] == [0, 0, 4, 8, None, None]


def test_calibration_bins_include_upper_bound(table):
    scores = [(1, "t", 0.0, 0), (2, "t", 0.1, 1), (3, "t", 0.5, 1)]
    scores += [(4, "t", NAN, 1), (5, "t", 1.0, None)]
    result_df = evaluation.calibration(table(SCORE_LOG_SCHEMA, scores), ["tool"])
    _assert_rows(result_df, ("t", 1, 2, 0.05, 0.5, 0.405), ("t", 5, 1, 0.5, 1, 0.25))
    _assert_rows(evaluation.calibration(table(SCORE_LOG_SCHEMA, []), ["tool"]))


def test_adverse_impact_and_classification_thresholds_are_exclusive(table):
    employees_df = table(
        "employee_id long, gender string", [(1, "F"), (2, "M"), (3, "X"), (4, None)]
    )
    scores = [*[(1, "t", 0.9, 1)] * 3, (1, "t", 0.9, 0), (1, "t", 0.5, 1)]
    scores += [(2, "t", 0.6, 1), (3, "t", 0.5, 0), (4, "t", 0.9, 1)]
    _assert_rows(
        evaluation.metrics_by_group(
            table(SCORE_LOG_SCHEMA, scores), employees_df, "tool", "gender"
        ),
        ("t", "F", 5, 0.8, 0.75, 1, 0.8, False),
        ("t", "M", 1, 1, 1, 0, 1, False),
        ("t", "X", 1, 0, 0, 0, 0, True),
    )


def test_value_on_iqr_bound_is_not_an_outlier(table):
    schema = "employee_id long, age double"
    ages = [-6, -5, 10, 10, 15, 20, 20, 35, 36, NAN]
    result_df = iqr_outliers(table(schema, enumerate(map(float, ages))), ["age"])
    _assert_rows(
        result_df, (0, "age", -6, -5, 35, "low"), (8, "age", 36, -5, 35, "high")
    )
    _assert_rows(iqr_outliers(table(schema, []), ["age"]))


def test_column_profile_skips_nulls_and_requires_two_values_for_stddev(table):
    schema = "flag int, ratio double"
    result_df = profile_columns(
        table(schema, [(1, 2.5), (0, None), (1, None)]), ["flag", "ratio"]
    )
    _assert_rows(
        result_df,
        ("flag", "int", 0, 0, 0.6667, 0.5774, 0, 1),
        ("ratio", "double", 2, 66.67, 2.5, None, 2.5, 2.5),
    )
    _assert_rows(
        profile_columns(table(schema, []), ["flag"]), ("flag", "int", 0, *[None] * 5)
    )


@pytest.fixture
def promotions(table):
    """Return a DataFrame with 30 of 100 promoted in group M and 10 of 100 in group F."""
    rows = [
        (label, n < promoted)
        for label, promoted in [("M", 30), ("F", 10)]
        for n in range(100)
    ]
    return table("sex string, promoted boolean", [*rows, ("M", None), (None, True)])


def test_promotion_tests_accept_custom_group_labels(promotions):
    result_df = promotion_tests(promotions, ("M", "F"), "sex")
    _assert_rows(result_df, ("promoted", 30, 100, 10, 100, 3.5355, 0.0004))


def test_audit_accepts_custom_outcome_column(promotions, tmp_path):
    path = tmp_path / "audit.json"
    dimension_stats = (3, 0.333, True, 11.2812, 1, 0.000783)
    _assert_rows(
        audit_outcome(promotions, "promoted", ["sex"], path),
        ("sex", "F", 100, 10, 0.1, *dimension_stats, "F", None, None),
        ("sex", "M", 100, 30, 0.3, *dimension_stats, "F", 3.5355, 0.0004),
    )
    audit_outcome(
        promotions, "promoted", ["sex", "site"], path, compared_with={"sex": "M"}
    )
    report = json.loads(path.read_bytes())["dimensions"]
    assert report["site"] == {"error": "column not found"}
    assert (report["sex"]["chi2"], report["sex"]["compared_with"]) == (
        dimension_stats[3],
        "M",
    )
    assert [group["z_stat"] for group in report["sex"]["groups"].values()] == [
        -3.5355,
        None,
    ]


def test_tenure_bands_are_configurable(table):
    hires = [(1, utc(2023, 1, 1)), (2, utc(2022, 1, 1))]
    employees_df = table("employee_id long, hire_date timestamp", hires)
    payroll_df = table("employee_id long", [(1,), (2,), (3,)])
    config = Config()
    banded_df = with_tenure_band(
        payroll_df, employees_df, config.override(tenure_bands=["0-2", "2+"])
    )
    assert collect_column(banded_df, "tenure_band") == ["0-2", "2+", None]
    with pytest.raises(ValueError, match="tenure_bands must"):
        config.override(tenure_bands=["0-2", "3+"])


def test_reverting_to_previous_salary_starts_new_period(table):
    days = [utc(2024, 10, day) for day in range(1, 6)]
    salaries = ["100", "1.25e2", "n/a", "125", "100"]
    versions = [
        (1, day, salary, "yes") for day, salary in zip(days, salaries, strict=True)
    ]
    employees_df = table(
        "employee_id long, salary double", [(1, 100.0), (2, 0.0), (3, NAN)]
    )
    result_df = raises.salary_periods(
        employees_df,
        table(EMPLOYEE_VERSION_SCHEMA, [*versions * 2, (2, days[0], "7", "no")]),
    )
    assert sorted(tuple(row.values()) for row in records(result_df)) == [
        (1, 1, 100, None, days[1], None),
        (1, 2, 125, days[1], days[4], 25),
        (1, 3, 100, days[4], None, -20),
        (2, 1, 0, None, days[0], None),
        (2, 2, 7, days[0], None, None),
    ]


def test_salary_raises_use_latest_version_of_active_employees(table):
    employees = [
        (1, "Male", "Mid"),
        (2, "Male", None),
        (3, "Female", "VP"),
        (4, "Female", "VP"),
    ]
    schema = "employee_id long, gender string, level string, salary double"
    old_ts = utc(2024, 10, 1)
    new_ts = utc(2024, 11, 1)
    versions = [
        (1, old_ts, "500", "y"),
        (1, new_ts, "110", "y"),
        (2, new_ts, "100", "y"),
    ]
    versions += [
        (3, new_ts, "98", "y"),
        (4, old_ts, "200", "y"),
        (4, new_ts, "200", "n"),
    ]
    employees_df = table(schema, [(*employee, 100.0) for employee in employees])
    _assert_rows(
        raises.raises_by_gender(employees_df, table(EMPLOYEE_VERSION_SCHEMA, versions)),
        ("all", "all", "Female", 1, 0, -2, -2, 7),
        ("all", "all", "Male", 2, 1, 5, 5, 0),
        ("level", "Mid", "Male", 1, 1, 10, 10, 0),
        ("level", "VP", "Female", 1, 0, -2, -2, None),
    )
