"""Edge-case tests for column expressions. All malformed strings are synthetic."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterlens.functions import bands, dates, numbers, parsing, ratings, significance
from rosterlens.functions.draws import DeterministicRandom
from tests.support import INF, NAN, collect_column, utc


@pytest.fixture
def apply(table):
    """Provide a helper that evaluates a column function on each input tuple or scalar."""

    def evaluate(function, data_type, inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        names = [f"c{index}" for index in range(len(rows[0]))]
        schema = ", ".join(["place int", *[f"{name} {data_type}" for name in names]])
        input_df = table(schema, [(index, *row) for index, row in enumerate(rows)])
        return collect_column(
            input_df.withColumn("result", function(*map(col, names))), "result", "place"
        )

    return evaluate


@pytest.fixture
def check(apply):
    def assert_results_equal(function, data_type, expected):
        assert (
            dict(zip(expected, apply(function, data_type, expected), strict=True))
            == expected
        )

    return assert_results_equal


def test_parse_number_is_strict(check):
    valid = {
        "7": 7,
        " 12 ": 12,
        "+3.": 3,
        "-.5": -0.5,
        "6.1000e+04": 61_000,
        "1e-999": 0,
    }
    invalid = [
        "",
        "x",
        "NaN",
        "inf",
        "1e999",
        "3,5",
        "$6",
        "5d",
        "0x10",
        "٣",
        "4\n",
        ".",
        None,
    ]
    check(parsing.parse_number, "string", {**valid, **dict.fromkeys(invalid)})


def test_parse_timestamp_is_strict_and_uses_utc(check):
    valid = {
        " 2020-02-29 ": utc(2020, 2, 29),
        "2024-03-10T02:30:00": utc(2024, 3, 10, 2, 30),
        "1969-12-31 23:59:59": utc(1969, 12, 31, 23, 59, 59),
        "1582-10-10": utc(1582, 10, 10),
        "9999-12-31": utc(9999, 12, 31),
    }
    invalid_dates = [
        "2023-02-29",
        "2020-13-01",
        "0000-01-01",
        "17/05/2019",
        "44197",
        "2020-1-5",
        "",
    ]
    invalid_times = [
        f"2020-01-05{time}"
        for time in (" 24:00:00", " 23:59:60", "T10:00", "T01:02:03Z")
    ]
    check(
        parsing.parse_timestamp,
        "string",
        {**valid, **dict.fromkeys(invalid_dates + invalid_times)},
    )


def test_parse_flag_is_case_insensitive(check):
    expected = {
        "False": False,
        " Y ": True,
        "0": False,
        "TRUE": True,
        "on leave": None,
        "2": None,
    }
    check(parsing.parse_flag, "string", expected)


def test_tenure_bands_include_zero_and_upper_bounds(check):
    expected = {
        0.0: "0-1",
        1.0: "0-1",
        1.01: "1-3",
        5.0: "3-5",
        10.0: "5-10",
        10.1: "10+",
    }
    check(
        bands.tenure_band,
        "double",
        {**expected, **dict.fromkeys([-0.1, NAN, INF, None])},
    )


def test_pay_status_upper_bounds_are_inclusive(check):
    expected = {
        0.95: "underpaid",
        0.9501: "fair",
        1.05: "fair",
        1.06: "overpaid",
        None: "unknown",
    }
    check(bands.pay_status, "double", expected)


def test_rounding_is_half_even(check):
    check(
        lambda value: numbers.round_scaled(value, 2),
        "double",
        {0.125: 0.12, 0.375: 0.38},
    )


def test_round_to_significant_bits_preserves_order(apply):
    magnitudes = [
        5e-324,
        1e-310,
        0.1,
        1.0,
        1.0009,
        1.002,
        1.006,
        60_000.25,
        1e300,
        1.7e308,
    ]
    values = sorted([0.0, *magnitudes, *[-magnitude for magnitude in magnitudes]])
    rounded = apply(
        lambda _: numbers.round_to_significant_bits("c0", 9), "double", values
    )
    assert rounded == sorted(rounded) and np.isfinite(rounded).all()
    assert rounded[values.index(1.0009)] == 1.0


def test_days_and_months_are_rounded_down(check):
    start = utc(2024, 3, 9, 12)
    days_by_delta = {
        timedelta(hours=23): 0,
        timedelta(hours=24): 1,
        timedelta(microseconds=-1): -1,
    }
    check(
        dates.elapsed_days,
        "timestamp",
        {(start, start + delta): days for delta, days in days_by_delta.items()},
    )
    check(dates.in_months, "int", {760: 24, 761: 25, -1: -1, -761: -25})


def test_rating_statistics_ignore_nulls(check):
    all_null = (None, None, None)
    check(
        lambda *row: ratings.row_mean(row), "double", {(3, None, 1): 2, all_null: None}
    )
    expected_stddevs = {
        (3, 3.5, 4): 0.5,
        (2, 2, 2): 0,
        (None, None, 4): None,
        all_null: None,
    }
    check(lambda *row: ratings.row_stddev(row), "double", expected_stddevs)


def test_tail_probabilities_match_published_critical_values(apply):
    critical_values = [(3.841459, 1), (5.991465, 2), (11.070498, 5), (124.342113, 100)]
    p_values = apply(
        significance.chi_square_tail, "double", [*critical_values, (0, 3), (1e12, 3)]
    )
    assert p_values == pytest.approx([0.05] * 4 + [1, 0], abs=1e-7)
    assert apply(
        significance.two_sided_normal_tail, "double", [-1.959964]
    ) == pytest.approx([0.05])


def test_z_statistic_handles_degenerate_groups(check):
    expected = {(0, 5, 0, 7): 0, (5, 5, 7, 7): 0, (0, 0, 1, 2): None}
    check(significance.two_proportion_z, "bigint", expected)


def test_exactly_four_fifths_is_not_adverse_impact(check):
    scale = 10**13
    expected = {
        (1, 15, 1, 12): False,
        (4 * scale - 1, 10 * scale, scale, 2 * scale): True,
    }
    check(significance.below_four_fifths, "bigint", expected)


def test_random_bits_are_uniform_and_independent_across_salts_and_seeds(spark):
    columns = [
        DeterministicRandom(["id"], seed).bits(salt)
        for seed, salt in [(3, "a"), (3, "b"), (4, "a")]
    ]
    sample = spark.range(40_000).select(*columns).toPandas() / 2.0**64
    assert list(sample.mean()) == pytest.approx([0] * 3, abs=0.01)
    assert list(sample.var()) == pytest.approx([1 / 12] * 3, rel=0.04)
    assert np.abs(sample.corr().to_numpy() - np.eye(3)).max() < 0.02
