"""Tests for exact quantiles against NumPy and for the error bounds of each approximation."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterlens.operators.quantiles import describe, describe_many
from rosterlens.operators.ranks import values_at_ranks
from rosterlens.operators.roc import estimate_roc_auc
from rosterlens.queries import evaluation, managers, pay, preparation, risk
from rosterlens.queries.sql import render_statement
from tests.support import (
    INF,
    NAN,
    to_sorted_pandas,
    collect_by_key,
    load,
    records,
    run_sql,
)

QUANTILES = {"lowest": 0.0, "fifth": 0.2, "median": 0.5, "high": 0.999, "highest": 1.0}


def _make_edge_case_groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    return {
        "single": np.array([4.0]),
        "constant": np.full(90, 0.1),
        "mostly tied": np.r_[np.full(200, 60_000.0), rng.normal(60_000, 5, 100)],
        "crowded": 1 + rng.permutation(300) * np.finfo(float).eps,
        "nested scales": 1 + 2.0 ** -rng.integers(10, 52, 300),
        "every magnitude": rng.choice([-1, 1], 300) * 10 ** rng.uniform(-150, 150, 300),
        "around zero": np.r_[-0.0, 0.0, rng.normal(0, 1e-310, 60)],
    }


def _assert_within_rank_tolerance(values, estimate: float, probability: float) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("describer", [describe, describe_many])
def test_summary_statistics_match_numpy(table, either_plan, describer):
    groups = _make_edge_case_groups()
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [
        ("crowded", None),
        ("crowded", INF),
        ("empty", NAN),
        ("empty", None),
        (None, 1.0),
    ]
    actual = collect_by_key(
        describer(table("g string, v double", rows), "v", ["g"], QUANTILES), "g"
    )

    assert set(actual.pop("empty").values()) == {"empty", 0, None}
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        row, quantiles = actual[name], np.quantile(values, list(QUANTILES.values()))
        assert [row[key] for key in QUANTILES] == pytest.approx(
            quantiles, rel=1e-13, abs=1e-320
        )
        assert (row["count"], row["min"], row["max"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row["mean"] == pytest.approx(values.mean())
        assert row["std"] == (
            pytest.approx(values.std(ddof=1)) if len(values) > 1 else None
        )


def test_describe_returns_one_row_for_empty_input(table, either_plan):
    (row,) = records(
        describe(table("v double", []), "v", buckets={"small": "value < 1"})
    )
    assert {name for name, value in row.items() if value is not None} == {
        "count",
        "small",
    }
    assert row["count"] == row["small"] == 0


def test_values_at_ranks_preserves_bigint_precision(table, either_plan):
    ids = [-(2**63), *range(2**63 - 200, 2**63)]
    df = table("g int, id bigint", [(1, value) for value in ids])
    ranks = {"first": "0", "middle": "count div 2", "beyond": "count"}
    result_df = values_at_ranks(df, col("id"), ["g"], ranks)
    assert records(result_df) == [
        {"g": 1, "first": ids[0], "middle": ids[100], "beyond": None}
    ]


def test_values_at_ranks_handles_extreme_doubles(table, scale_out):
    values = sorted(
        sign * 1.7e308 / divisor for sign in (-1, 1) for divisor in range(1, 60)
    )
    df = table("v double", [(value,) for value in values])
    result_df = values_at_ranks(df, col("v"), [], {"low": "7", "high": "100"})
    assert records(result_df) == [{"low": values[7], "high": values[100]}]


def test_approx_quantiles_of_large_group_are_within_rank_tolerance(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr("double(id * 7919 % 200000) AS v")
    (actual,) = records(describe(df, "v", quantiles=QUANTILES, exact=False))
    for name, probability in QUANTILES.items():
        _assert_within_rank_tolerance(np.arange(200_000), actual[name], probability)


def test_approx_salary_quantiles_are_within_rank_tolerance(spark, any_dir):
    keys = ["department", "job_level"]
    groups = (
        load(any_dir, "pay_records").dropna(subset="salary").groupby(keys)["salary"]
    )
    actual = collect_by_key(pay.approx_salary_quantiles(spark, any_dir), *keys)
    assert {
        key: row["salary_count"] for key, row in actual.items()
    } == groups.size().to_dict()
    for key, salaries in groups:
        for percentile in (10, 25, 50, 75, 90):
            _assert_within_rank_tolerance(
                salaries, actual[key][f"p{percentile}"], percentile / 100
            )


def test_approx_salary_bands_match_cut_points(spark, any_dir):
    salaries = (
        load(any_dir, "employees").set_index("employee_id")["salary"].sort_index()
    )
    actual = to_sorted_pandas(
        preparation.approx_salary_bands(spark, any_dir), "employee_id"
    )
    (cut_points,) = set(map(tuple, actual["cut_points"]))
    for quintile, cut_point in enumerate(cut_points, start=1):
        _assert_within_rank_tolerance(salaries.dropna(), cut_point, quintile / 5)
    band_indices = np.searchsorted(cut_points, salaries.dropna())
    assert actual["salary"].equals(salaries)
    assert list(actual["salary_band"].dropna()) == [
        f"P{20 * n}-{20 * n + 20}" for n in band_indices
    ]


def test_approx_salary_equity_ratio_uses_peer_medians(spark, any_dir):
    profiles = load(any_dir, "talent_profiles").set_index("employee_id").sort_index()
    actual = to_sorted_pandas(
        risk.approx_salary_equity_ratio(spark, any_dir), "employee_id"
    )
    for _, peers in profiles.dropna(subset="salary").groupby(
        ["department", "job_level"]
    ):
        (median,) = set(actual.loc[peers.index, "peer_median"])
        _assert_within_rank_tolerance(peers["salary"], median, 0.5)
    assert actual["peer_median"][profiles["department"].isna()].isna().all()
    expected_ratios = (
        profiles["salary"] / actual["peer_median"].replace(0, NAN)
    ).fillna(1)
    assert actual["salary_equity_ratio"].equals(expected_ratios)


def test_approx_manager_churn_is_within_five_percent(spark, any_dir):
    history = run_sql("FROM manager_history", any_dir).drop_null().to_pandas()
    periods = {
        str(year): rows
        for year, rows in history.groupby(history["change_date"].dt.year)
    }
    actual = collect_by_key(managers.approx_manager_churn(spark, any_dir), "period")
    assert actual.keys() == {*periods, "all"}
    for period, rows in {**periods, "all": history}.items():
        distinct_counts = [rows["employee_id"].nunique(), rows["manager_id"].nunique()]
        estimates = [actual[period]["employees"], actual[period]["managers"]]
        assert actual[period]["assignments"] == len(rows)
        assert estimates == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_approx_roc_auc_is_within_tolerance(spark, any_dir):
    exact = {
        row["tool"]: row
        for row in run_sql(render_statement("roc_auc"), any_dir).to_pylist()
    }
    actual = collect_by_key(evaluation.approx_roc_auc(spark, any_dir), "tool")
    assert actual == {
        tool: pytest.approx(row, abs=0.002) for tool, row in exact.items()
    }


def test_roc_auc_estimate_is_exact_when_scores_fall_in_one_bin(table, either_plan):
    rows = [("timid", 0.5 + step * 1e-9, int(step >= 60)) for step in range(100)]
    rows += [("no leavers", 0.3, 0)]
    scores_df = table("tool string, probability double, attrition int", rows)
    actual = collect_by_key(estimate_roc_auc(scores_df, ["tool"]), "tool")
    assert (actual["timid"]["roc_auc"], actual["no leavers"]["roc_auc"]) == (1, None)
